"""Year-over-year comparisons on aggregated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_previous_year(counts: DataFrame, keys: tuple[str, str], value: str, previous: str) -> DataFrame:
    """Add ``previous``: the value of the same key in the calendar year before, NULL when absent.

    An equi-join with the table shifted by one year (not ``lag``), so a missing year gives NULL
    rather than the value of the last year present. Meant for aggregated tables.
    """
    key, year = keys
    before = counts.select(F.col(key).alias("__k"), (F.col(year) + 1).alias("__y"), F.col(value).alias(previous))
    joined = counts.join(before, (F.col(key) == F.col("__k")) & (F.col(year) == F.col("__y")), "left")
    return joined.drop("__k", "__y")
