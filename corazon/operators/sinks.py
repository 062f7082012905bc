"""Table writes. Every write replaces what it targets, so a rerun never appends twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the unpartitioned Parquet table at ``path`` and return it read back.

    Reading the written files back cuts the lineage, so consumers never recompute the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], replace_all: bool = True) -> None:
    """Write Parquet partitioned by ``partition_by``.

    ``replace_all`` replaces the whole table; otherwise only the partitions present in ``df`` are
    replaced (dynamic partition overwrite) and every other partition is left untouched.
    """
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    if not replace_all:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace a table partitioned by ``partition_by``, with few, well-sized files per folder.

    The rebalance hint shuffles rows on the partition values and lets adaptive execution split a
    partition value that is too large for one task and merge the small ones, so a hot value is
    written by several tasks and a small table does not explode into thousands of tiny files.
    """
    balanced = df.hint("rebalance", *partition_by)
    balanced.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
