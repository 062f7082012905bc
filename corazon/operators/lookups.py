"""Catalog lookups: left equi-joins that add a code's label to fact rows.

Catalogs are small dimensions, but their size is still checked before they are broadcast: a
catalog above ``BROADCAST_MAX_ROWS`` entries is joined with an ordinary shuffle join instead, with
adaptive execution free to split skewed fact keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.functions._util import as_column

# Largest catalog, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count is within the bound."""
    return F.broadcast(df) if rows <= max_rows else df


@dataclass(frozen=True)
class CatalogLookup:
    """One code -> label dimension, projected to its key and label, with its row count."""

    name: str
    entries: DataFrame  # columns: key, label
    rows: int

    def joinable(self) -> DataFrame:
        return bounded_broadcast(self.entries, self.rows)


def add_label(df: DataFrame, catalog: CatalogLookup, code: str | Column, label: str) -> DataFrame:
    """Left-join the catalog label of ``code`` as column ``label``.

    An unmatched or NULL code gets a NULL label; a key listed twice in the catalog yields one row
    per entry. ``code`` may be an expression, e.g. the integer value of a text code.
    """
    key = f"__key_{label}"
    side = catalog.joinable().select(F.col("key").alias(key), F.col("label").alias(label))
    joined = df.join(side, as_column(code) == F.col(key), "left")
    return joined.drop(key)
