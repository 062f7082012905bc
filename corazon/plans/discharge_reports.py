"""Reports over discharges: field-level cleaning views, rankings, trends, stays and samples.

Reports on the detail aggregate first, then apply windows or self-joins to the aggregated rows,
which hold one row per state, year or code rather than one per discharge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corazon.functions import age_band, age_in_years, lenient_int, parse_date_formats
from corazon.operators import ensure_columns
from corazon.operators.series import with_previous_year
from corazon.plans.discharges import INT_FIELDS
from corazon.sources.tables import DISCHARGE_FIELDS, SNAPSHOT, SOURCE

DEATH_REASON_LABEL = "DEFUNCIÓN"
TOP_CAUSES = 5
# Relative rank error of the approximate percentiles: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
LONG_STAY_DAYS = 365
STAY_TOLERANCE_DAYS = 1


def lower_median(col: str):
    """The smallest value v such that at least half of the group's non-NULL values are <= v.

    The aggregate keeps one counter per distinct value, so memory follows the number of distinct
    ages or stay lengths, not the number of rows.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def discharge_date_parse(rows: DataFrame) -> DataFrame:
    r = ensure_columns(rows, DISCHARGE_FIELDS)
    return r.select(
        SOURCE, SNAPSHOT, "ID",
        parse_date_formats("INGRE").alias("INGRE_FECHA"),
        parse_date_formats("EGRESO").alias("EGRESO_FECHA"),
    ).withColumn("ANIO", F.year("EGRESO_FECHA"))


def discharge_int_cast(rows: DataFrame) -> DataFrame:
    r = ensure_columns(rows, DISCHARGE_FIELDS)
    return r.select(SOURCE, SNAPSHOT, F.col("ID").alias("ID_TEXTO"), *[lenient_int(c).alias(c) for c in INT_FIELDS])


def discharge_age_years(rows: DataFrame) -> DataFrame:
    r = ensure_columns(rows, DISCHARGE_FIELDS)
    years = age_in_years(lenient_int("EDAD"), lenient_int("CVEEDAD"))
    return r.select(SOURCE, SNAPSHOT, "ID", years.alias("EDAD_ANIOS")).withColumn("RANGO_EDAD", age_band("EDAD_ANIOS"))


def top_causes_by_state(detail: DataFrame, top: int = TOP_CAUSES) -> DataFrame:
    """The most frequent diagnoses per state and year; RANGO counts strictly larger codes, so ties stay."""
    counts = detail.groupBy("ENTIDAD", "ANIO", "AFECPRIN").agg(
        F.count(F.lit(1)).alias("EGRESOS"), F.max("DESCRIPCION_CAUSA").alias("DESCRIPCION_CAUSA")
    )
    ranking = Window.partitionBy("ENTIDAD", "ANIO").orderBy(F.col("EGRESOS").desc())
    ranked = counts.withColumn("RANGO", F.rank().over(ranking).cast("int"))
    return ranked.where(F.col("RANGO") <= top).select(
        "ENTIDAD", "ANIO", "AFECPRIN", "EGRESOS", "RANGO", "DESCRIPCION_CAUSA"
    )


def monthly_discharge_trend(detail: DataFrame) -> DataFrame:
    monthly = detail.groupBy("ANIO", F.month("EGRESO").alias("MES")).agg(F.count(F.lit(1)).alias("EGRESOS"))
    running = Window.partitionBy("ANIO").orderBy("MES").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ACUMULADO", F.sum("EGRESOS").over(running))


def discharge_year_over_year(detail: DataFrame) -> DataFrame:
    counts = detail.groupBy("ENTIDAD", "ANIO").agg(F.count(F.lit(1)).alias("EGRESOS"))
    joined = with_previous_year(counts, ("ENTIDAD", "ANIO"), "EGRESOS", "PREVIO")
    change = (F.col("EGRESOS") - F.col("PREVIO")).cast("double") / F.col("PREVIO")
    return joined.select("ENTIDAD", "ANIO", "EGRESOS", "PREVIO", change.alias("CAMBIO"))


def discharge_date_conflicts(detail: DataFrame) -> DataFrame:
    diff = F.datediff("EGRESO", "INGRE")
    reason = (
        F.when(F.col("INGRE") > F.col("EGRESO"), "ORDEN")
        .when(F.col("DIAS_ESTA").isNotNull() & (F.abs(F.col("DIAS_ESTA") - diff) > STAY_TOLERANCE_DAYS), "DIAS")
        .when(F.col("DIAS_ESTA") > LONG_STAY_DAYS, "LARGA")
    )
    flagged = detail.select("ID", "ENTIDAD", "ANIO", "INGRE", "EGRESO", "DIAS_ESTA", diff.alias("DIFERENCIA"),
                            reason.alias("TIPO"))
    return flagged.where(F.col("TIPO").isNotNull())


def length_of_stay_stats(detail: DataFrame) -> DataFrame:
    return detail.groupBy("ENTIDAD", "ANIO").agg(
        F.count(F.lit(1)).alias("EGRESOS"),
        F.count("DIAS_ESTA").alias("CON_DIAS"),
        F.avg("DIAS_ESTA").alias("PROMEDIO"),
        F.min("DIAS_ESTA").alias("MINIMO"),
        F.max("DIAS_ESTA").alias("MAXIMO"),
        lower_median("DIAS_ESTA").cast("int").alias("MEDIANA"),
    )


def in_hospital_death_share(detail: DataFrame) -> DataFrame:
    died = F.col("MOTIVO_EGRESO") == DEATH_REASON_LABEL
    counts = detail.groupBy("ENTIDAD", "ANIO").agg(
        F.count(F.lit(1)).alias("EGRESOS"), F.count(F.when(died, 1)).alias("DEFUNCIONES")
    )
    return counts.withColumn("PROPORCION", F.col("DEFUNCIONES").cast("double") / F.col("EGRESOS"))


def approx_stay_quantiles(detail: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate stay percentiles from a mergeable quantile sketch per state."""
    quantiles = F.percentile_approx("DIAS_ESTA", [0.5, 0.9, 0.99], accuracy)
    per_state = detail.where(F.col("DIAS_ESTA").isNotNull()).groupBy("ENTIDAD").agg(
        F.count(F.lit(1)).alias("N"), quantiles.alias("q")
    )
    return per_state.select(
        "ENTIDAD", "N", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("P50", "P90", "P99"))]
    )


def approx_distinct_causes(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct main-diagnosis codes per raw state text, estimated with HyperLogLog++."""
    return rows.groupBy("ENTIDAD").agg(
        F.count(F.lit(1)).alias("FILAS"),
        F.approx_count_distinct("AFECPRIN", rsd=relative_error).cast("double").alias("CODIGOS"),
    )


def heavy_hitter_causes(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes holding at least ``share`` of all rows.

    Counts are exact: a per-code count is a partial aggregation whose output is bounded by the
    number of distinct codes, so it costs no more than a sketch and needs no error margin. The row
    total is a single number computed first.
    """
    total = rows.count()
    counts = rows.where(F.col("AFECPRIN").isNotNull()).groupBy("AFECPRIN").agg(F.count(F.lit(1)).alias("EGRESOS"))
    return counts.where(F.col("EGRESOS") >= F.lit(share * total))


SAMPLE_COLUMNS = ("ID", "ENTIDAD", "ANIO", "EGRESO", "EDAD", "SEXO", "AFECPRIN")


def stratified_discharge_sample(detail: DataFrame, fraction: float = 0.01, seed: int = 20260408) -> DataFrame:
    """Keep each detail row independently with probability ``fraction`` (Bernoulli sampling).

    Independent draws give every state a binomial share of its own rows, so the sample is
    stratified without collecting any state's rows in one place. A draw is a hash of the seed, the
    row's values and its number among equal rows. The same input therefore gives the same sample on
    any cluster, however its rows are partitioned.
    """
    equal = detail.groupBy(*SAMPLE_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    rows = equal.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__copy", *SAMPLE_COLUMNS), 11) / float(1 << 53)
    return rows.where(draw < fraction).select(*SAMPLE_COLUMNS)
