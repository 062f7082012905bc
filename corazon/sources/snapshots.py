"""Snapshots of landed sources: the partitioned bronze table and the merged current table.

Bronze keeps every download as its own partition (source, snapshot date); writing a snapshot
again replaces only its own partitions. The current table merges snapshots in date order into one
row per (source, record id), keeping each key's row from the newest snapshot that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from corazon.operators import bounded_broadcast, write_partitioned
from corazon.sources.tables import LANDED_DISCHARGE_COLUMNS, SNAPSHOT, SOURCE

VERSION = "version"
COPY = "copy"
#: Names of the folders for an empty and a missing source. Spark has one folder for both and reads it as NULL.
EMPTY_SOURCE, NO_SOURCE = "(empty)", "(none)"


def with_folder_names(rows: DataFrame) -> DataFrame:
    """Rows whose source is never empty or NULL, so that it can name a folder and be joined on."""
    return rows.withColumn(SOURCE, F.when(F.col(SOURCE) == "", EMPTY_SOURCE).otherwise(F.coalesce(SOURCE, F.lit(NO_SOURCE))))


def with_source_names(rows: DataFrame) -> DataFrame:
    """Undo ``with_folder_names``."""
    return rows.withColumn(SOURCE, F.when(F.col(SOURCE) == EMPTY_SOURCE, "").when(F.col(SOURCE) != NO_SOURCE, F.col(SOURCE)))


def land_snapshot(rows: DataFrame, path: str, replace_all: bool = False) -> None:
    """Write rows into the bronze table partitioned by source and snapshot date.

    Only the partitions present in ``rows`` are replaced, so a same-day rerun overwrites its own
    snapshot and leaves every other one as it was. The writer sorts a task's rows by partition; rebalanced
    rows keep that sort small, however much one task reads.
    """
    # What one task read of a snapshot can only be split further by another key.
    spread = with_folder_names(rows).withColumn("__part", F.pmod(F.xxhash64("ID"), F.lit(16)))
    write_partitioned(spread.hint("rebalance", SOURCE, SNAPSHOT, "__part").drop("__part"), path, [SOURCE, SNAPSHOT], replace_all=replace_all)


def read_bronze(spark: SparkSession, path: str, columns: Sequence[str] = LANDED_DISCHARGE_COLUMNS) -> DataFrame:
    # The schema is given because Spark would otherwise read a source named 0123 as a number.
    schema = ", ".join(f"`{c}` {'date' if c == SNAPSHOT else 'string'}" for c in columns)
    return with_source_names(spark.read.schema(schema).option("basePath", path).parquet(path)).select(*columns)


def newest_row_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` compared left to right as text, NULL lowest.

    ``max`` of a struct is an ordinary partial aggregate, so a key repeated many times is reduced
    inside each task before the shuffle.
    """
    payload = [c for c in rows.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__p_{c}") for c in payload])
    best = rows.groupBy(*keys).agg(F.max(rank).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.__p_{c}").alias(c) for c in payload]).select(*rows.columns)


def merge_snapshot(current: DataFrame, snapshot: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The table after merging rows: new keys are inserted, others keep the greater row by ``order``.

    Current and incoming rows are ranked together, so an old snapshot that arrives late or again
    never replaces newer values.
    """
    return newest_row_per_key(current.unionByName(snapshot), keys, order)


class MergedTable:
    """A Parquet table kept per source in two alternating copies; readers see each source's newer one.

    Sources go in and come out as ``with_folder_names`` gives them.

    A merge writes only the sources that arrived, each over its older copy. So it never overwrites files
    it is reading, and storage doesn't grow with the number of merges.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _copies(self, schema: StructType) -> DataFrame:
        # The schema is given because Spark would otherwise read a source named 0123 as a number.
        stored = StructType([*schema.fields, StructField(VERSION, LongType()), StructField(COPY, LongType())])
        try:
            return self.spark.read.schema(stored).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], stored)

    def _versions(self, schema: StructType) -> DataFrame:
        """The current version of each source, counted and then broadcast when within the bound."""
        versions = self._copies(schema).groupBy(SOURCE).agg(F.max(VERSION).alias(VERSION))
        return bounded_broadcast(versions, versions.count())

    def read(self, schema: StructType) -> DataFrame:
        rows = self._copies(schema).join(self._versions(schema), [SOURCE, VERSION], "left_semi")
        return rows.select(*schema.names)

    def replace_sources(self, rows: DataFrame) -> DataFrame:
        """Replace every source found in ``rows`` and return the whole table."""
        next_version = F.coalesce(F.col(VERSION), F.lit(0)) + 1
        numbered = rows.join(self._versions(rows.schema), SOURCE, "left").withColumn(VERSION, next_version)
        write_partitioned(numbered.withColumn(COPY, F.col(VERSION) % 2), self.path, [SOURCE, COPY], replace_all=False)
        return self.read(rows.schema)


def merge_snapshots_into(table: MergedTable, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge every snapshot in ``rows`` into ``table`` as if merged one date after another.

    Merging dates in ascending order leaves, for each key, its row from the newest snapshot that
    holds it; ranking rows by snapshot date first gives that result in a single merge, however many
    snapshots arrive. Merging a snapshot again changes nothing.
    """
    rows = with_folder_names(rows)
    arrived = rows.select(SOURCE).distinct()
    arrived = bounded_broadcast(arrived, arrived.count())
    current = table.read(rows.schema).join(arrived, SOURCE, "left_semi")
    return with_source_names(table.replace_sources(merge_snapshot(current, rows, keys, (SNAPSHOT, *order))))
