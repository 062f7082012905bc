"""Alarms while a state's heart-disease deaths run above last year's level.

The stream only keeps counts per state and day, one small table per batch. A batch that runs again
after a stop replaces its own counts, so nothing is lost or doubled. Alarms are worked out from all counts
whenever they are read, so a late registration corrects earlier days: alarms can appear and vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corazon.functions import date_from_parts
from corazon.plans.mortality import DEATH_DATE_PARTS, SUMMARY_YEARS, death_records

STATES = (1, 32)
#: Standard deviations of last year's daily deaths that count as ordinary, per day and in all.
SLACK, ALARM = 0.5, 5.0


def daily_deaths(deaths: DataFrame) -> DataFrame:
    """Kept heart-disease deaths per state and day of death."""
    kept = death_records(deaths).where(F.col("ENT_RESID").between(*STATES) & F.col("ANIO_OCUR").between(*SUMMARY_YEARS))
    dated = kept.select("ENT_RESID", date_from_parts(*DEATH_DATE_PARTS).alias("DIA")).where("DIA IS NOT NULL")
    return dated.groupBy("ENT_RESID", "DIA").agg(F.count(F.lit(1)).alias("MUERTES"))


def start_daily_counts(rows: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Count the streaming death records ``rows`` into ``sink``, as far as they have arrived."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        daily_deaths(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    counts = spark.read.schema("ENT_RESID int, DIA date, MUERTES long").parquet(sink)
    return counts.groupBy("ENT_RESID", "DIA").agg(F.sum("MUERTES").alias("MUERTES"))


def surge_alarms(counts: DataFrame) -> DataFrame:
    """Days on which a state's excess over last year's level is above the alarm line.

    The excess adds up each day's deaths beyond last year's daily mean and half a standard deviation. It
    never falls below zero and starts anew each year. That is the running sum less its own smallest value so
    far, so a window gives it without going day by day.
    """
    begin = f"{SUMMARY_YEARS[0]}-01-01"
    last = counts.agg(F.max("DIA")).first()[0]
    days = F.sequence(F.lit(begin).cast("date"), F.greatest(F.lit(last).cast("date"), F.lit(begin).cast("date")))
    calendar = counts.select("ENT_RESID").distinct().select("ENT_RESID", F.explode(days).alias("DIA"))
    filled = calendar.join(counts, ["ENT_RESID", "DIA"], "left").fillna(0, ["MUERTES"]).withColumn("__year", F.year("DIA"))
    levels = filled.groupBy("ENT_RESID", (F.col("__year") + 1).alias("__year")).agg(F.avg("MUERTES").alias("ESPERADAS"), F.stddev_pop("MUERTES").alias("__spread"))
    compared = filled.join(levels.where("ESPERADAS > 0"), ["ENT_RESID", "__year"])
    so_far = Window.partitionBy("ENT_RESID", "__year").orderBy("DIA").rowsBetween(Window.unboundedPreceding, 0)
    beyond = F.col("MUERTES") - F.col("ESPERADAS") - SLACK * F.col("__spread")
    summed = compared.withColumn("__sum", F.sum(beyond).over(so_far))
    excess = F.col("__sum") - F.least(F.lit(0.0), F.min("__sum").over(so_far))
    alarms = summed.withColumn("EXCESO", excess).where(F.col("EXCESO") > ALARM * F.col("__spread"))
    return alarms.select("ENT_RESID", "DIA", "MUERTES", "ESPERADAS", "EXCESO")
