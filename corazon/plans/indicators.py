"""Indicators that combine subjects: rates per 100,000, standardised rates, comparisons of deaths
with hospital discharges, and excess mortality.

Every join here is between aggregated tables (one row per state, year, sex and perhaps band), so
no record-level data is shuffled by these steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corazon.functions import code_category, starts_with_code
from corazon.plans.discharge_reports import DEATH_REASON_LABEL
from corazon.plans.population_reports import STATE_RANGE, both_sexes_in_states

PER = 100_000
RATE_YEARS = (2015, 2024)
STANDARD_YEAR = 2020
BASELINE_YEARS = (2015, 2019)
COMPARISON_YEARS = (2020, 2024)


def rate(count: str, population: str):
    return F.when(F.col(population) != 0, F.col(count) * F.lit(PER) / F.col(population)).cast("double")


def ratio(numerator: str, denominator: str):
    return F.when(F.col(denominator) != 0, F.col(numerator) / F.col(denominator)).cast("double")


def heart_mortality_rates(summary: DataFrame, totals: DataFrame) -> DataFrame:
    deaths = both_sexes_in_states(summary, "ENT_RESID").groupBy("ENT_RESID", "ANIO_OCUR", "SEXO").agg(
        F.sum("TOTAL_MUERTES").alias("MUERTES")
    )
    pop = totals.select(
        F.col("CLAVE_ENT").alias("ENT_RESID"), F.col("ANO").alias("ANIO_OCUR"), "SEXO",
        F.col("POB_TOTAL").alias("POBLACION"),
    )
    joined = deaths.join(pop, ["ENT_RESID", "ANIO_OCUR", "SEXO"], "left")
    return joined.select("ENT_RESID", "ANIO_OCUR", "SEXO", "MUERTES", "POBLACION", rate("MUERTES", "POBLACION").alias("TASA"))


def age_specific_mortality_rates(summary: DataFrame, by_age: DataFrame, years=RATE_YEARS) -> DataFrame:
    """Rates per state, year, sex and band, one row per population stratum so zero-death strata appear."""
    strata = both_sexes_in_states(by_age).where(F.col("ANO").between(*years)).select(
        "CLAVE_ENT", "ANO", "SEXO", "RANGO_EDAD", F.col("POBLACION_TOTAL").alias("POBLACION")
    )
    deaths = summary.groupBy(
        F.col("ENT_RESID").alias("CLAVE_ENT"), F.col("ANIO_OCUR").alias("ANO"), "SEXO", "RANGO_EDAD"
    ).agg(F.sum("TOTAL_MUERTES").alias("MUERTES"))
    joined = strata.join(deaths, ["CLAVE_ENT", "ANO", "SEXO", "RANGO_EDAD"], "left").withColumn(
        "MUERTES", F.coalesce(F.col("MUERTES"), F.lit(0)).cast("bigint")
    )
    return joined.select("CLAVE_ENT", "ANO", "SEXO", "RANGO_EDAD", "MUERTES", "POBLACION",
                         rate("MUERTES", "POBLACION").alias("TASA"))


def age_standardized_mortality(age_rates: DataFrame, standard_year: int = STANDARD_YEAR) -> DataFrame:
    """Direct standardisation: band rates weighted by the standard year's national band shares.

    The weights table has one row per age band (eighteen rows), so it is broadcast.
    """
    band_pop = age_rates.where(F.col("ANO") == standard_year).groupBy("RANGO_EDAD").agg(
        F.sum("POBLACION").alias("__band")
    )
    weights = band_pop.select(
        "RANGO_EDAD",
        # A window over the eighteen band rows only.
        (F.col("__band") / F.sum("__band").over(Window.partitionBy())).alias("__w"),
    )
    weighted = age_rates.join(F.broadcast(weights), "RANGO_EDAD", "left")
    contribution = F.coalesce(F.col("__w") * F.col("TASA"), F.lit(0.0))
    return weighted.groupBy("CLAVE_ENT", "ANO", "SEXO").agg(
        F.sum("MUERTES").alias("MUERTES"),
        F.when(F.max("__w").isNotNull(), F.sum(contribution)).cast("double").alias("TASA_ESTANDAR"),
    )


def discharge_rates_by_state(summary: DataFrame, totals: DataFrame) -> DataFrame:
    counts = summary.groupBy("ID_ESTADO", "ANIO_ANALISIS").agg(F.sum("TOTAL_EGRESOS").alias("EGRESOS"))
    pop = totals.where(F.col("SEXO").isin("HOMBRES", "MUJERES")).groupBy(
        F.col("CLAVE_ENT").alias("ID_ESTADO"), F.col("ANO").alias("ANIO_ANALISIS")
    ).agg(F.sum("POB_TOTAL").alias("POBLACION"))
    joined = counts.join(pop, ["ID_ESTADO", "ANIO_ANALISIS"], "left")
    return joined.select("ID_ESTADO", "ANIO_ANALISIS", "EGRESOS", "POBLACION", rate("EGRESOS", "POBLACION").alias("TASA"))


def deaths_vs_discharges_by_cause(death_detail: DataFrame, discharge_detail: DataFrame) -> DataFrame:
    deaths = death_detail.groupBy(
        code_category("CAUSA_DEF").alias("CATEGORIA"), F.col("ANIO_OCUR").alias("ANIO")
    ).agg(F.count(F.lit(1)).alias("MUERTES"))
    stays = discharge_detail.groupBy(code_category("AFECPRIN").alias("CATEGORIA"), "ANIO").agg(
        F.count(F.lit(1)).alias("EGRESOS")
    )
    joined = deaths.join(stays, ["CATEGORIA", "ANIO"], "full").fillna(0, ["MUERTES", "EGRESOS"])
    return joined.select("CATEGORIA", "ANIO", "MUERTES", "EGRESOS", ratio("MUERTES", "EGRESOS").alias("RAZON"))


def hospital_vs_registered_deaths(discharge_detail: DataFrame, death_detail: DataFrame) -> DataFrame:
    in_hospital = discharge_detail.where(F.col("MOTIVO_EGRESO") == DEATH_REASON_LABEL).groupBy("ENTIDAD", "ANIO").agg(
        F.count(F.lit(1)).alias("EN_HOSPITAL")
    )
    registered = death_detail.groupBy(F.col("ENT_RESID").alias("ENTIDAD"), F.col("ANIO_OCUR").alias("ANIO")).agg(
        F.count(F.lit(1)).alias("REGISTRADAS")
    )
    joined = in_hospital.join(registered, ["ENTIDAD", "ANIO"], "full").where(F.col("ENTIDAD").between(*STATE_RANGE))
    joined = joined.fillna(0, ["EN_HOSPITAL", "REGISTRADAS"])
    return joined.select("ENTIDAD", "ANIO", "EN_HOSPITAL", "REGISTRADAS",
                         ratio("EN_HOSPITAL", "REGISTRADAS").alias("PROPORCION"))


def excess_mortality(summary: DataFrame) -> DataFrame:
    """Deaths of each comparison year against the mean of the baseline years, per state and sex."""
    yearly = both_sexes_in_states(summary, "ENT_RESID").groupBy("ENT_RESID", "SEXO", "ANIO_OCUR").agg(
        F.sum("TOTAL_MUERTES").alias("MUERTES")
    )
    n_base = BASELINE_YEARS[1] - BASELINE_YEARS[0] + 1
    base = yearly.groupBy("ENT_RESID", "SEXO").agg(
        (F.coalesce(F.sum(F.when(F.col("ANIO_OCUR").between(*BASELINE_YEARS), F.col("MUERTES"))), F.lit(0))
         / F.lit(n_base)).cast("double").alias("BASE")
    )
    # Every state and sex gets each comparison year, present or not.
    grid = base.withColumn("ANIO_OCUR", F.explode(F.sequence(F.lit(COMPARISON_YEARS[0]), F.lit(COMPARISON_YEARS[1]))))
    joined = grid.join(yearly, ["ENT_RESID", "SEXO", "ANIO_OCUR"], "left").withColumn(
        "MUERTES", F.coalesce(F.col("MUERTES"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "ENT_RESID", "SEXO", "ANIO_OCUR", "MUERTES", "BASE",
        (F.col("MUERTES") - F.col("BASE")).alias("EXCESO"), ratio("MUERTES", "BASE").alias("RAZON"),
    )


def heart_code_share(deaths: DataFrame, discharge_rows: DataFrame) -> DataFrame:
    """Share of records coded as heart disease per year, before any other validation."""
    death_share = deaths.groupBy(F.lit("DEFUNCIONES").alias("SUJETO"), F.col("ANIO_REGIS").alias("ANIO")).agg(
        F.count(F.lit(1)).alias("FILAS"), F.count(F.when(starts_with_code("CAUSA_DEF"), 1)).alias("FILAS_I")
    )
    file_year = F.regexp_extract("FUENTE", r"egresos_(\d+)", 1).try_cast("int")
    stay_share = discharge_rows.groupBy(F.lit("EGRESOS").alias("SUJETO"), file_year.alias("ANIO")).agg(
        F.count(F.lit(1)).alias("FILAS"), F.count(F.when(starts_with_code("AFECPRIN"), 1)).alias("FILAS_I")
    )
    both = death_share.unionByName(stay_share)
    return both.withColumn("PROPORCION", F.col("FILAS_I") / F.col("FILAS"))


def death_change_drivers(rates: DataFrame, first: int = 2015, last: int = 2024) -> DataFrame:
    """Each state's change in deaths, split into population growth, ageing and changed risk.

    Deaths are the population, times each stratum's share of it, times the stratum's risk. What one of these
    three adds depends on whether the others have changed before it, so its effect is averaged over
    all orders. The three effects add up to the change.
    """
    known = rates.where(F.col("ANO").isin(first, last) & (F.col("POBLACION") > 0))

    def of(name: str, year: int) -> Column:
        return F.sum(F.when(F.col("ANO") == year, F.col(name)))

    strata = known.groupBy("CLAVE_ENT", "SEXO", "RANGO_EDAD").agg(
        *[of(name, year).alias(f"{alias}{n}") for n, year in enumerate((first, last)) for name, alias in (("POBLACION", "p"), ("MUERTES", "d"))]
    )

    def expected(shares: int, risks: int) -> Column:
        """Deaths per inhabitant with the age structure of one year and the risks of another."""
        deaths = F.col(f"p{shares}") * F.col(f"d{risks}") / F.col(f"p{risks}")
        return F.coalesce(F.sum(deaths), F.lit(0.0)) / F.sum(f"p{shares}")

    states = strata.groupBy("CLAVE_ENT").agg(
        *[F.sum(f"{name}{n}").alias(f"{name}{n}") for name in "pd" for n in (0, 1)],
        *[expected(s, r).alias(f"e{s}{r}") for s in (0, 1) for r in (0, 1)],
    ).where("p0 IS NOT NULL AND p1 IS NOT NULL")
    return states.select(
        "CLAVE_ENT", F.col("d0").alias(f"MUERTES_{first}"), F.col("d1").alias(f"MUERTES_{last}"),
        F.expr("(p1 - p0) * (2 * e00 + e01 + e10 + 2 * e11) / 6").alias("CRECIMIENTO"),
        F.expr("((2 * p0 + p1) * (e10 - e00) + (p0 + 2 * p1) * (e11 - e01)) / 6").alias("ENVEJECIMIENTO"),
        F.expr("((2 * p0 + p1) * (e01 - e00) + (p0 + 2 * p1) * (e11 - e10)) / 6").alias("RIESGO"),
    )
