"""The history of discharge records: every version with the dates between which it held.

A version is a run of a source's snapshots that all hold the record with the same values. The table is
stored per source. A new snapshot is compared with the versions that are still open, so older
snapshots need not be read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corazon.operators import bounded_broadcast
from corazon.sources.snapshots import MergedTable, newest_row_per_key, with_folder_names, with_source_names
from corazon.sources.tables import DISCHARGE_FIELDS, SNAPSHOT, SOURCE

FROM, UNTIL = "DESDE", "HASTA"
RECORD = (SOURCE, "ID")
VALUES = tuple(DISCHARGE_FIELDS[1:])


def _versions(rows: DataFrame) -> DataFrame:
    """Versions among snapshot rows that also tell since when they hold (``FROM``)."""
    dates = rows.select(SOURCE, SNAPSHOT).distinct()
    order = Window.partitionBy(SOURCE).orderBy(SNAPSHOT)
    dates = dates.withColumn("__turn", F.row_number().over(order)).withColumn("__next", F.lead(SNAPSHOT).over(order)).checkpoint()
    placed = rows.where("ID IS NOT NULL").join(bounded_broadcast(dates, dates.count()), [SOURCE, SNAPSHOT])
    of_record = Window.partitionBy(*RECORD).orderBy("__turn")
    values = F.struct(*VALUES)
    goes_on = (F.lag("__turn").over(of_record) == F.col("__turn") - 1) & F.lag(values).over(of_record).eqNullSafe(values)
    runs = placed.withColumn("__begins", F.when(goes_on, 0).otherwise(1)).withColumn("__run", F.sum("__begins").over(of_record))
    ends = F.max(F.struct("__turn", "__next"))["__next"]
    return runs.groupBy(*RECORD, "__run", *VALUES).agg(F.min(FROM).alias(FROM), ends.alias(UNTIL)).select(*RECORD, FROM, UNTIL, *VALUES)


def add_snapshots(table: MergedTable, rows: DataFrame) -> DataFrame:
    """Add the snapshots in ``rows`` to the stored history and return it whole.

    Of several rows of a record in one snapshot the greatest by its values counts, compared as text with NULL
    lowest. Snapshots go in by date: one no newer than the last change in its source's history is
    ignored, so adding a snapshot again changes nothing.
    """
    rows = newest_row_per_key(with_folder_names(rows).select(*RECORD, SNAPSHOT, *VALUES), (*RECORD, SNAPSHOT), VALUES).withColumn(FROM, F.col(SNAPSHOT))
    stored = table.read(rows.select(*RECORD, FROM, F.col(FROM).alias(UNTIL), *VALUES).schema)
    arrived = rows.select(SOURCE).distinct()
    stored = stored.join(bounded_broadcast(arrived, arrived.count()), SOURCE, "left_semi")
    last = stored.groupBy(SOURCE).agg(F.max(F.greatest(FROM, UNTIL)).alias("__last")).checkpoint()
    last = bounded_broadcast(last, last.count())
    newer = rows.join(last, SOURCE, "left").where(F.col("__last").isNull() | (F.col(SNAPSHOT) > F.col("__last"))).drop("__last")
    still_open = stored.where(F.col(UNTIL).isNull()).join(last, SOURCE).withColumn(SNAPSHOT, F.col("__last"))
    changed = _versions(newer.unionByName(still_open.select(*newer.columns)))
    return with_source_names(table.replace_sources(stored.where(F.col(UNTIL).isNotNull()).unionByName(changed)))


def as_known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The records of each source's newest snapshot up to ``day``."""
    return history.where((F.col(FROM) <= F.lit(day)) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > F.lit(day))))

