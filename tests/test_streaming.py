"""Streams over a landing folder give the batch tables, across a stop and restart."""

import os

from pyspark.sql import functions as F

from corazon.jobs import silver
from corazon.sources.catalogs import Catalogs
from corazon.streaming import deaths as death_stream
from corazon.streaming import discharges as discharge_stream
from tests.compare import rows_of_spark


def _land_in_waves(spark, table, landing, waves=2):
    """Split the table into waves by a stable hash and land each wave as its own folder."""
    tagged = table.withColumn("__wave", F.pmod(F.xxhash64(*table.columns), F.lit(waves)))
    for wave in range(waves):
        tagged.where(F.col("__wave") == wave).drop("__wave").write.parquet(f"{landing}/wave={wave}")
        yield wave


def _stream(spark, landing, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a stop between a batch's output and its commit would: the batch runs again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_discharge_streams_match_batch_tables(spark, small_dir, scratch):
    raw = spark.read.parquet(os.path.join(small_dir, "egresos.parquet"))
    catalogs = Catalogs.read(spark, small_dir)
    landing = os.path.join(scratch, "landing")
    detail_sink, summary_sink = os.path.join(scratch, "detail"), os.path.join(scratch, "summary")
    for _ in _land_in_waves(spark, raw, landing):
        discharge_stream.start_detail_stream(
            _stream(spark, landing, raw.schema), catalogs, detail_sink, os.path.join(scratch, "ck-detail")
        ).awaitTermination()
        discharge_stream.start_summary_stream(
            _stream(spark, landing, raw.schema), catalogs, summary_sink, os.path.join(scratch, "ck-summary")
        ).awaitTermination()
        for name in ("ck-detail", "ck-summary"):
            _forget_last_commit(os.path.join(scratch, name))
    expected = rows_of_spark(silver.discharge_detail(spark, small_dir))
    assert rows_of_spark(discharge_stream.read_detail(spark, detail_sink)) == expected
    published = discharge_stream.publish_detail(spark, detail_sink, os.path.join(scratch, "published"))
    assert rows_of_spark(published) == expected
    assert rows_of_spark(discharge_stream.read_summary(spark, summary_sink)) == rows_of_spark(
        silver.discharge_summary(spark, small_dir))
    assert {name for name in os.listdir(summary_sink) if "=" in name} == {"copy=0", "copy=1"}


def test_death_stream_matches_batch_detail(spark, small_dir, scratch):
    raw = spark.read.parquet(os.path.join(small_dir, "defunciones.parquet"))
    catalogs = Catalogs.read(spark, small_dir)
    landing, sink = os.path.join(scratch, "landing"), os.path.join(scratch, "sink")
    for _ in _land_in_waves(spark, raw, landing):
        death_stream.start_death_stream(
            _stream(spark, landing, raw.schema), catalogs, sink, os.path.join(scratch, "ck")
        ).awaitTermination()
    assert rows_of_spark(death_stream.read_detail(spark, sink)) == rows_of_spark(silver.mortality_detail(spark, small_dir))
