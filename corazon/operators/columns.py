"""Column-name handling and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name, without trimming."""
    return df.toDF(*[c.upper() for c in df.columns])


def ensure_columns(df: DataFrame, names: Sequence[str], dtype: str = "string") -> DataFrame:
    """Add each missing column as NULL of ``dtype``, so later steps can select it by name."""
    missing = [n for n in names if n not in df.columns]
    if not missing:
        return df
    return df.withColumns({n: F.lit(None).cast(dtype) for n in missing})


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a frame becomes NULL, duplicates stay."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_by_name needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def compute_once(df: DataFrame, exprs: dict) -> DataFrame:
    """Set columns from costly expressions, evaluated once per row even when filters read them.

    When a filter on a projected column is pushed below the projection, Catalyst copies the
    column's expression into the filter, so it runs twice. A filter cannot move below a generator
    whose output it reads, so the values come from ``inline`` over a one-element array: one row per
    input row, with the expressions computed once. Column order is kept; new names go last.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in exprs]
    generated = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in exprs.items()])))
    order = list(df.columns) + [name for name in exprs if name not in df.columns]
    return df.select(*kept, generated).select(*[F.col(f"`{c}`") for c in order])
