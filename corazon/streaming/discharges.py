"""Streaming discharge detail and summary, with retraction of superseded snapshots.

A source (FUENTE) may be landed again under a newer snapshot date (FECHA_CORTE); from then on the
rows of its older snapshots no longer count. Streams therefore keep the snapshot of every output
row and record which snapshots they have seen; readers keep only each source's newest snapshot.

* Detail: every micro-batch writes its detail rows and the snapshots it saw into folders named by
  batch id. A replayed batch rewrites the same folders with the same rows, so output is
  exactly-once across restarts; a batch counts only once its snapshot record is written.
  ``publish_detail`` rewrites the rows that count now as a table of their own.
* Summary: one streaming aggregation counts detail rows per snapshot and stratum, plus one marker
  group per snapshot seen; the state lives in the checkpoint, and every batch publishes the whole
  (small) table of counts, so each group appears once with its current count. Batches take turns
  between two copies: readers always find a complete one, and older counts are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corazon.operators import bounded_broadcast, overwrite_table
from corazon.plans.discharges import DETAIL_COLUMNS, SUMMARY_KEYS, discharge_detail
from corazon.sources.catalogs import Catalogs
from corazon.sources.tables import SNAPSHOT, SOURCE

ROWS = "rows"
SEEN = "snapshots"
EPOCH = "epoch"
COPY = "copy"
BATCH = "batch"
KIND = "__kind"
DETAIL_KIND = "D"
SNAPSHOT_KIND = "S"


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_detail_stream(
    rows: DataFrame, catalogs: Catalogs, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the detail stream over the streaming raw discharge rows ``rows``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        detail = discharge_detail(batch, catalogs, carry=(SOURCE, SNAPSHOT))
        detail.write.mode("overwrite").parquet(f"{sink}/{ROWS}/{BATCH}={batch_id}")
        seen = batch.select(SOURCE, SNAPSHOT).distinct()
        seen.write.mode("overwrite").parquet(f"{sink}/{SEEN}/{BATCH}={batch_id}")

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def _newest_snapshots(seen: DataFrame) -> DataFrame:
    return seen.groupBy(SOURCE).agg(F.max(SNAPSHOT).alias(SNAPSHOT))


def read_detail(spark: SparkSession, sink: str) -> DataFrame:
    """The current detail: rows of committed batches from each source's newest snapshot."""
    seen = spark.read.parquet(f"{sink}/{SEEN}")
    # One row per batch and snapshot seen: small, counted, then broadcast so the detail rows are
    # never shuffled by source.
    entries = seen.count()
    committed = bounded_broadcast(seen.select(BATCH).distinct(), entries)
    newest = bounded_broadcast(_newest_snapshots(seen), entries)
    rows = spark.read.parquet(f"{sink}/{ROWS}").join(committed, BATCH, "left_semi")
    current = rows.join(newest, [SOURCE, SNAPSHOT], "left_semi")
    return current.select(*DETAIL_COLUMNS)


def publish_detail(spark: SparkSession, sink: str, table: str) -> DataFrame:
    """Rewrite the current detail (newest snapshot of each source) as the table at ``table``.

    The sink keeps every batch as an append-only log; the published table holds only the rows that
    count now, so rows of superseded snapshots are gone from it. Run after the stream has caught up
    (or on a schedule); each run replaces the table.
    """
    return overwrite_table(read_detail(spark, sink), table)


def start_summary_stream(
    rows: DataFrame, catalogs: Catalogs, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the summary stream: running counts per snapshot and stratum, kept in streaming state."""
    keys = list(SUMMARY_KEYS)
    detail = discharge_detail(rows, catalogs, carry=(SOURCE, SNAPSHOT)).select(
        F.lit(DETAIL_KIND).alias(KIND), SOURCE, SNAPSHOT, *keys
    )
    markers = rows.select(
        F.lit(SNAPSHOT_KIND).alias(KIND), SOURCE, SNAPSHOT,
        *[F.lit(None).cast(detail.schema[k].dataType).alias(k) for k in keys],
    )
    counts = detail.unionByName(markers).groupBy(KIND, SOURCE, SNAPSHOT, *keys).agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(EPOCH, F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/{COPY}={batch_id % 2}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_summary(spark: SparkSession, sink: str) -> DataFrame:
    """The current summary: counts of each source's newest snapshot from the latest published batch."""
    published = spark.read.parquet(sink)
    latest = published.agg(F.max(EPOCH)).first()[0]
    counts = published.where(F.col(EPOCH) == latest)
    newest = _newest_snapshots(counts.where(F.col(KIND) == SNAPSHOT_KIND))
    current = counts.where(F.col(KIND) == DETAIL_KIND).join(newest, [SOURCE, SNAPSHOT], "left_semi")
    summed = current.groupBy(*SUMMARY_KEYS).agg(F.sum("n").alias("TOTAL_EGRESOS"))
    return summed.withColumnsRenamed(SUMMARY_KEYS).select(*SUMMARY_KEYS.values(), "TOTAL_EGRESOS")
