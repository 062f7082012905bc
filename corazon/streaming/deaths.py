"""Streaming death detail: new death registrations appended to the detail table.

The death detail has no retraction, so the stream writes through Spark's file sink, whose commit
log makes the output exactly-once across restarts: readers see only files of committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corazon.plans.mortality import DETAIL_COLUMNS, mortality_detail
from corazon.sources.catalogs import Catalogs


def start_death_stream(
    rows: DataFrame, catalogs: Catalogs, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    detail = mortality_detail(rows, catalogs)
    writer = detail.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_detail(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*DETAIL_COLUMNS)
