"""Reports over registered deaths: decoding views, registration lag, medians, roll-ups and pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corazon.functions import age_band, code_category, date_from_parts, decode_packed_age, sentinel_to_null
from corazon.plans.discharge_reports import PERCENTILE_ACCURACY, lower_median
from corazon.plans.mortality import (
    BIRTH_DATE_PARTS,
    DATE_PARTS,
    DEATH_DATE_PARTS,
    MAX_STATE,
    SUMMARY_YEARS,
    death_records,
    heart_deaths,
)

UNKNOWN_YEAR = 9999


def death_age_decode(deaths: DataFrame) -> DataFrame:
    years = decode_packed_age("EDAD")
    return deaths.select(
        "ENT_RESID", "ANIO_OCUR", F.col("EDAD").alias("EDAD_CODIGO"), years.alias("EDAD_ANIOS")
    ).withColumn("RANGO_EDAD", age_band("EDAD_ANIOS"))


def death_date_build(deaths: DataFrame) -> DataFrame:
    cleaned = deaths.select("ENT_RESID", "CAUSA_DEF", "ANIO_REGIS", *[sentinel_to_null(p).alias(p) for p in DATE_PARTS])
    return cleaned.select(
        "ENT_RESID", "CAUSA_DEF", "ANIO_REGIS",
        date_from_parts(*DEATH_DATE_PARTS).alias("FECHA_OCURR"),
        date_from_parts(*BIRTH_DATE_PARTS).alias("FECHA_NACIM"),
    )


def death_registration_lag(deaths: DataFrame) -> DataFrame:
    """Years between death and registration per registration year, over every cause."""
    known = deaths.where(
        F.col("ANIO_OCUR").isNotNull() & F.col("ANIO_REGIS").isNotNull()
        & (F.col("ANIO_OCUR") != UNKNOWN_YEAR) & (F.col("ANIO_REGIS") != UNKNOWN_YEAR)
    )
    counts = known.groupBy("ANIO_REGIS", (F.col("ANIO_REGIS") - F.col("ANIO_OCUR")).alias("REZAGO")).agg(
        F.count(F.lit(1)).alias("DEFUNCIONES")
    )
    per_year = Window.partitionBy("ANIO_REGIS")
    return counts.withColumn("PROPORCION", F.col("DEFUNCIONES") / F.sum("DEFUNCIONES").over(per_year))


def median_age_at_death(detail: DataFrame) -> DataFrame:
    return detail.where(F.col("EDAD").isNotNull()).groupBy("ENT_RESID", "ANIO_OCUR").agg(
        F.count(F.lit(1)).alias("MUERTES"),
        lower_median("EDAD").cast("int").alias("MEDIANA"),
        F.avg("EDAD").alias("PROMEDIO"),
    )


def approx_median_age_at_death(detail: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    return detail.where(F.col("EDAD").isNotNull()).groupBy("ENT_RESID", "ANIO_OCUR").agg(
        F.count(F.lit(1)).alias("MUERTES"),
        F.percentile_approx("EDAD", 0.5, accuracy).cast("int").alias("MEDIANA"),
    )


def cause_rollup_state(detail: DataFrame) -> DataFrame:
    """Deaths per state and diagnosis category, with state subtotals and the grand total."""
    rolled = detail.withColumn("CATEGORIA", code_category("CAUSA_DEF")).rollup("ENT_RESID", "CATEGORIA").agg(
        F.count(F.lit(1)).alias("MUERTES"), F.grouping_id().alias("__g")
    )
    level = F.when(F.col("__g") == 0, 2).when(F.col("__g") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("NIVEL"), "ENT_RESID", "CATEGORIA", "MUERTES")


def cause_year_pivot(detail: DataFrame, years: tuple[int, int] = SUMMARY_YEARS) -> DataFrame:
    """Deaths per diagnosis category with one column per year; the year list is fixed, so the
    pivot needs no extra pass to find its values."""
    year_list = list(range(years[0], years[1] + 1))
    in_range = detail.where(F.col("ANIO_OCUR").between(*years)).withColumn("CATEGORIA", code_category("CAUSA_DEF"))
    pivoted = in_range.groupBy("CATEGORIA").pivot("ANIO_OCUR", year_list).agg(F.count(F.lit(1)))
    columns = [F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"A{y}") for y in year_list]
    out = pivoted.select("CATEGORIA", *columns)
    total = sum((F.col(f"A{y}") for y in year_list), F.lit(0)).cast("bigint")
    return out.withColumn("TOTAL", total)


def death_count_by_registration_vintage(deaths: DataFrame, years: tuple[int, int] = SUMMARY_YEARS) -> DataFrame:
    """How each death year's count grows as later registration years arrive."""
    kept = death_records(deaths).where(F.col("ANIO_OCUR").between(*years))
    counts = kept.groupBy("ANIO_OCUR", "ANIO_REGIS").agg(F.count(F.lit(1)).alias("REGISTRADAS"))
    running = Window.partitionBy("ANIO_OCUR").orderBy("ANIO_REGIS").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("ACUMULADAS", F.sum("REGISTRADAS").over(running))


def death_quarantine(deaths: DataFrame) -> DataFrame:
    """Heart-disease deaths the detail drops, each with the first rule it breaks; raw values kept."""
    heart = heart_deaths(deaths.withColumn("__anio_ocur_raw", F.col("ANIO_OCUR")))
    missing_field = F.lit(False)
    for c in ("ENT_RESID", "SEXO", "EDAD", "TIPO_DEFUN"):
        missing_field = missing_field | F.col(c).isNull()
    missing_part = F.lit(False)
    for c in DATE_PARTS:
        missing_part = missing_part | F.col(c).isNull()
    reason = (
        F.when(missing_field, "CAMPO_NULO")
        .when(missing_part, "FECHA_DESCONOCIDA")
        .when(F.col("ENT_RESID") > MAX_STATE, "ENTIDAD_FUERA")
    )
    flagged = heart.select(
        "ENT_RESID", "CAUSA_DEF", "EDAD", F.col("__anio_ocur_raw").alias("ANIO_OCUR"), "ANIO_REGIS",
        reason.alias("MOTIVO"),
    )
    return flagged.where(F.col("MOTIVO").isNotNull())
