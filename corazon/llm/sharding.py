"""Sharding along a Hilbert curve, so that a shard covers a compact region of the metadata.

Each metadata column is quantised to a few bits by its own quantiles, a text column by those of its
values' ranks. The Hilbert curve visits the
resulting grid in steps between neighbouring cells, so a run of documents in curve order spans a
narrow range of *every* column, and readers that filter on any of them can skip most files by their
minimum and maximum values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.llm.workspace import ranked, written
from corazon.operators import bounded_broadcast

DIMENSIONS = ("source", "lang", "n_chars")
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid cells (rows of coordinates below ``2 ** bits``).

    The cube is halved along every axis, ``bits`` times. A cell's octant (quadrant, ...) comes from
    one bit per coordinate, numbered in Gray code; the coordinates are then mirrored and swapped so
    that the curve inside the octant again starts and ends at the corners it should.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] & half) != 0
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if axis:
                axes[axis] = axes[axis] ^ swap
    index = np.zeros(len(cells), dtype=np.int64)
    parity = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            index = (index << 1) | parity
    return index


def _with_numbers(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``df`` with each column as a double ``__axis<n>`` that keeps its order; a text becomes its rank among the distinct texts."""
    kinds = dict(df.dtypes)
    for n, name in enumerate(columns):
        if kinds[name] != "string":
            df = df.withColumn(f"__axis{n}", F.col(name).cast("double"))
            continue
        values, count = ranked(df.select(F.col(name).alias("__value")).where("__value IS NOT NULL").distinct(), "__value", label="distinct-values")
        ranks = written(values.select("__value", F.col("__rank").cast("double").alias(f"__axis{n}")), "value-ranks")
        df = df.join(bounded_broadcast(ranks, count), F.col(name) == F.col("__value"), "left").drop("__value")
    return df


def with_curve_position(df: DataFrame, columns: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """``df`` with ``__curve``: where each row lies on the Hilbert curve over ``columns``.

    The cut points are quantiles over all rows, ``2 ** bits - 2`` per column. NULL has cell 0 of its
    own.
    """
    axes = [f"__axis{n}" for n in range(len(columns))]
    numbered = _with_numbers(df, columns)
    steps = [i / ((1 << bits) - 1) for i in range(1, (1 << bits) - 1)]
    cuts = [np.unique(found or []) for found in numbered.agg(*[F.percentile_approx(axis, steps, 10_000) for axis in axes]).first()]

    @F.pandas_udf("long")
    def position(rows: pd.DataFrame) -> pd.Series:
        cells = [np.where(rows[c].isna(), 0, 1 + np.searchsorted(cut, rows[c].to_numpy(float), side="left")) for c, cut in zip(rows, cuts)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return numbered.withColumn("__curve", position(F.struct(*axes))).drop(*axes)


def hilbert_shards(docs: DataFrame, shards: int, then: tuple[str, ...] = ("doc_id",), columns: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: runs of the curve order, equally many rows in each.

    Rows at one place of the curve are ordered by the columns ``then``. Shard sizes differ by at
    most one row, and slots count from 0 without gaps. Rows that tie in everything take their
    places in any order. With fewer rows than shards some shards stay empty.
    """
    placed, total = ranked(with_curve_position(docs, columns), "__curve", *then, label="curve-order")
    shard = F.expr(f"(__rank * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(__shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    placed = placed.withColumn("__shard", shard).withColumn("__slot", F.col("__rank") - first)
    return placed.select(*[placed[c] for c in docs.columns if c not in ("shard", "slot")], F.col("__shard").cast("int").alias("shard"), F.col("__slot").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, rows in curve order, for readers that prune files by column ranges."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.mode("overwrite").partitionBy("shard").parquet(path)
