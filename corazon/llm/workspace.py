"""Intermediate tables that several later steps read.

They go to the session's shared folder, so a lost executor costs only the tasks it was running:
the written rows stay readable and nothing upstream is computed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corazon.session import shared_dir


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/corazon-llm/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, *order, label: str) -> tuple[DataFrame, int]:
    """``df`` with its position in the given order as ``__rank`` (0, 1, ...), and its row count.

    The rows are range-partitioned and sorted in parallel. Only one row count per partition comes
    back to the session, to tell each partition where its ranks begin.
    """
    spot = F.monotonically_increasing_id()  # partition number << 33 | place in the partition
    rows = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__rank", spot), label)
    counts = rows.groupBy(F.shiftright("__rank", 33).alias("__part")).count().orderBy("__part").collect()
    begins, total = [], 0
    for part, count in counts:
        begins.append((part, total))
        total += count
    offsets = df.sparkSession.createDataFrame(begins or [(0, 0)], "__part long, __begin long")
    place = F.col("__rank").bitwiseAND(F.lit((1 << 33) - 1))
    joined = rows.join(F.broadcast(offsets), F.shiftright("__rank", 33) == F.col("__part"))
    return joined.withColumn("__rank", F.col("__begin") + place).drop("__part", "__begin"), total
