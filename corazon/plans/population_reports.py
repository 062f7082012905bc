"""Reports over the population projection: consistency, growth and the age-sex pyramid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.operators.reshape import POPULATION_BAND_COLUMNS
from corazon.operators.series import with_previous_year

STATE_RANGE = (1, 32)
SEXES = ("HOMBRES", "MUJERES")


def population_consistency_check(population: DataFrame) -> DataFrame:
    """Rows with a missing band or a total that differs from the sum of the bands."""
    band_sum = sum((F.coalesce(F.col(c), F.lit(0)) for c in POPULATION_BAND_COLUMNS), F.lit(0)).cast("bigint")
    null_bands = sum((F.col(c).isNull().cast("int") for c in POPULATION_BAND_COLUMNS), F.lit(0)).cast("int")
    checked = population.select(
        "CLAVE", "ANO", "SEXO", "POB_TOTAL", band_sum.alias("SUMA_BANDAS"), null_bands.alias("BANDAS_NULAS")
    ).withColumn("DIFERENCIA", F.col("POB_TOTAL") - F.col("SUMA_BANDAS"))
    return checked.where((F.col("BANDAS_NULAS") > 0) | ~F.col("POB_TOTAL").eqNullSafe(F.col("SUMA_BANDAS")))


def both_sexes_in_states(frame: DataFrame, state: str = "CLAVE_ENT") -> DataFrame:
    return frame.where(F.col(state).between(*STATE_RANGE) & F.col("SEXO").isin(*SEXES))


def population_growth(totals: DataFrame) -> DataFrame:
    """Yearly growth of each state's population, both sexes together (from the per-sex totals)."""
    per_year = both_sexes_in_states(totals).groupBy("CLAVE_ENT", "ANO").agg(F.sum("POB_TOTAL").alias("POBLACION"))
    joined = with_previous_year(per_year, ("CLAVE_ENT", "ANO"), "POBLACION", "PREVIO")
    growth = F.when(F.col("PREVIO") != 0, F.col("POBLACION") / F.col("PREVIO") - 1)
    return joined.select("CLAVE_ENT", "ANO", "POBLACION", "PREVIO", growth.cast("double").alias("CRECIMIENTO"))


def age_sex_pyramid(by_age: DataFrame) -> DataFrame:
    """Men and women per year and age band over the states (national rows excluded)."""
    states = by_age.where(F.col("CLAVE_ENT").between(*STATE_RANGE))
    sums = states.groupBy("ANO", "RANGO_EDAD").agg(
        F.coalesce(F.sum(F.when(F.col("SEXO") == SEXES[0], F.col("POBLACION_TOTAL"))), F.lit(0)).alias("HOMBRES"),
        F.coalesce(F.sum(F.when(F.col("SEXO") == SEXES[1], F.col("POBLACION_TOTAL"))), F.lit(0)).alias("MUJERES"),
    )
    both = F.col("HOMBRES") + F.col("MUJERES")
    return sums.withColumn("PROPORCION_HOMBRES", F.when(both != 0, F.col("HOMBRES") / both).cast("double"))
