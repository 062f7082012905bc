"""Hospital stays over time: episodes of care, returns to hospital and occupied beds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corazon.functions import starts_with_code
from corazon.plans.discharges import HEART_PREFIX, discharge_records, latest_snapshot, typed_discharges
from corazon.sources.tables import SOURCE

READMISSION_DAYS = 30
DEATH_REASON = 5


def care_episodes(stays: DataFrame, **facts: Column) -> DataFrame:
    """Each patient's stays joined into episodes, so that a transfer is not a new admission.

    A stay continues the episode if it begins at most a day after the latest discharge so far.
    Repeated rows count once; stays without a discharge date, or discharged before admission, are
    left out. ``facts`` adds columns, each an aggregate over the episode's stays.
    """
    kept = stays.distinct().where("ALTA >= INGRESO")
    order = Window.partitionBy("PACIENTE").orderBy("INGRESO", "ALTA")
    so_far = F.max("ALTA").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = so_far.isNull() | (F.datediff("INGRESO", so_far) > 1)
    # The default frame takes stays with equal dates together, so ties never fall into different episodes.
    numbered = kept.withColumn("__begins", begins.cast("int")).withColumn("__episode", F.sum("__begins").over(order))
    last = F.min(F.struct((-F.unix_date("ALTA")).alias("latest"), "ENTIDAD"))
    return (
        numbered.groupBy("PACIENTE", "__episode")
        .agg(
            F.min("INGRESO").alias("INICIO"),
            F.max("ALTA").alias("FIN"),
            F.count(F.lit(1)).alias("ESTANCIAS"),
            F.size(F.collect_set("CLUES")).cast("bigint").alias("HOSPITALES"),
            last["ENTIDAD"].alias("ENTIDAD"),
            F.coalesce(F.bool_or(starts_with_code("AFECPRIN", HEART_PREFIX)), F.lit(False)).alias("CORAZON"),
            F.coalesce(F.bool_or(F.col("MOTEGRE") == DEATH_REASON), F.lit(False)).alias("DEFUNCION"),
            *[value.alias(name) for name, value in facts.items()],
        )
        .withColumn("DIAS", F.datediff("FIN", "INICIO"))
        .select("PACIENTE", "INICIO", "FIN", "DIAS", "ESTANCIAS", "HOSPITALES", "ENTIDAD", "CORAZON", "DEFUNCION", *facts)
    )


def readmission_cases(episodes: DataFrame) -> DataFrame:
    """Heart-disease episodes with ``REINGRESO``: whether another one of the patient began within 30 days.

    Deaths can't return and are left out. So are episodes that end less than 30 days before the
    newest admission, as their time is not over yet.
    """
    newest = episodes.agg(F.max("INICIO")).first()[0]
    following = F.lead("INICIO").over(Window.partitionBy("PACIENTE").orderBy("INICIO"))
    back = F.coalesce(F.datediff(following, "FIN") <= READMISSION_DAYS, F.lit(False))
    return episodes.withColumn("REINGRESO", back).where(
        F.col("CORAZON") & ~F.col("DEFUNCION") & (F.datediff(F.lit(newest).cast("date"), "FIN") >= READMISSION_DAYS)
    )


def heart_readmission_rates(episodes: DataFrame) -> DataFrame:
    """Per state and year, the share of heart-disease episodes followed by another within 30 days."""
    rates = readmission_cases(episodes).groupBy("ENTIDAD", F.year("FIN").alias("ANIO")).agg(
        F.count(F.lit(1)).alias("EPISODIOS"), F.count_if("REINGRESO").alias("REINGRESOS")
    )
    return rates.withColumn("PROPORCION", F.col("REINGRESOS") / F.col("EPISODIOS"))


def readmission_free_curve(episodes: DataFrame) -> DataFrame:
    """Share of heart-disease patients not yet back in hospital, per state and day after going home.

    Patients who have not returned by the last day of the table are followed until then and drop out of
    those at risk, instead of counting as never returning (the Kaplan-Meier estimate). Episodes are
    first summed to one row per state and day, so the running products cover days, not patients.
    """
    following = F.lead("INICIO").over(Window.partitionBy("PACIENTE").orderBy("INICIO"))
    last = episodes.agg(F.max("INICIO")).first()[0]
    until = F.coalesce(following, F.lit(last).cast("date"))
    followed = episodes.withColumn("DIA", F.datediff(until, "FIN")).withColumn("__back", following.isNotNull())
    followed = followed.where(F.col("CORAZON") & ~F.col("DEFUNCION") & (F.col("FIN") <= F.lit(last).cast("date")))
    days = followed.groupBy("ENTIDAD", "DIA").agg(F.count(F.lit(1)).alias("__ended"), F.count_if("__back").alias("REINGRESOS"))
    order = Window.partitionBy("ENTIDAD").orderBy("DIA")
    at_risk = F.sum("__ended").over(order.rowsBetween(0, Window.unboundedFollowing))
    days = days.withColumn("EN_RIESGO", at_risk).where("REINGRESOS > 0")
    left = F.col("EN_RIESGO") - F.col("REINGRESOS")
    # Once all at risk are back, the share is 0 and stays there; its logarithm would not exist.
    none_left = F.min(left).over(order) == 0
    stayed = F.exp(F.sum(F.when(left > 0, F.ln(left / F.col("EN_RIESGO")))).over(order))
    variance = F.sum(F.when(left > 0, F.col("REINGRESOS") / (F.col("EN_RIESGO") * left))).over(order)
    return days.select(
        "ENTIDAD", "DIA", "EN_RIESGO", "REINGRESOS",
        F.when(none_left, 0.0).otherwise(stayed).alias("SIN_REINGRESO"),
        F.when(~none_left, stayed * F.sqrt(variance)).alias("ERROR_ESTANDAR"),
    )


def discharge_readmissions(rows: DataFrame) -> DataFrame:
    """Stays that begin within 30 days of an earlier stay with the same record id in one source."""
    dated = typed_discharges(latest_snapshot(rows).withColumn("__id", F.col("ID"))).where("INGRE IS NOT NULL AND EGRESO IS NOT NULL")
    earlier = Window.partitionBy(SOURCE, "__id").orderBy("INGRE", "EGRESO").rowsBetween(Window.unboundedPreceding, -1)
    stays = dated.select(SOURCE, F.col("__id").alias("ID"), F.max("EGRESO").over(earlier).alias("EGRESO_PREVIO"), "INGRE", "EGRESO")
    return stays.withColumn("DIAS", F.datediff("INGRE", "EGRESO_PREVIO")).where(F.col("DIAS") <= READMISSION_DAYS)


def hospital_daily_census(rows: DataFrame) -> DataFrame:
    """Heart-disease admissions, discharges and occupied beds per state and day.

    Stays are first summed to admissions and discharges per day. The running balance gives the beds
    occupied overnight, and it holds until the next day with a change. So the work does not grow with
    the length of stays.
    """
    stays = discharge_records(latest_snapshot(rows)).where("INGRE <= EGRESO")
    ends = F.inline(F.array(
        F.struct(F.col("INGRE").alias("DIA"), F.lit(1).alias("__in"), F.lit(0).alias("__out")),
        F.struct(F.col("EGRESO").alias("DIA"), F.lit(0).alias("__in"), F.lit(1).alias("__out")),
    ))
    days = stays.select("ENTIDAD", ends).groupBy("ENTIDAD", "DIA").agg(F.sum("__in").alias("__in"), F.sum("__out").alias("__out"))
    order = Window.partitionBy("ENTIDAD").orderBy("DIA")
    balance = days.withColumn("OCUPADAS", F.sum(F.col("__in") - F.col("__out")).over(order)).withColumn("__next", F.lead("DIA").over(order))
    until = F.when(F.col("OCUPADAS") > 0, F.date_sub("__next", 1)).otherwise(F.col("DIA"))
    filled = balance.withColumn("__day", F.explode(F.sequence("DIA", until)))
    change = F.col("__day") == F.col("DIA")
    return filled.select(
        "ENTIDAD",
        F.col("__day").alias("DIA"),
        F.when(change, F.col("__in")).otherwise(F.lit(0)).cast("bigint").alias("INGRESOS"),
        F.when(change, F.col("__out")).otherwise(F.lit(0)).cast("bigint").alias("ALTAS"),
        "OCUPADAS",
    )
