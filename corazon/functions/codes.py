"""Coded values: sentinels, lenient integer casts, prefix tests and label recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from corazon.functions._util import as_column

# Codes the statistics offices use for an unknown day, month or year.
UNKNOWN_PART_CODES = (99, 999, 9999)

# Harmonised sex labels used by every output table.
MEN = "HOMBRES"
WOMEN = "MUJERES"
UNKNOWN = "DESCONOCIDO"


def sentinel_to_null(col: str | Column, sentinels=UNKNOWN_PART_CODES) -> Column:
    """NULL where the value is one of the unknown-value codes, else the value.

    Text columns are compared by their integer value, so ``'99'`` and ``'0099'`` are both
    unknown while junk text such as ``'NA'`` is kept as it is.
    """
    c = as_column(col)
    return F.when(~F.coalesce(c.try_cast("int").isin(*sentinels), F.lit(False)), c)


def lenient_int(col: str | Column) -> Column:
    """Cast text to a 32-bit integer, NULL for anything malformed.

    Surrounding white space is ignored and leading zeros are allowed (``'007'`` is 7); decimals,
    exponents, words and values outside the 32-bit range give NULL instead of failing the job.
    """
    return as_column(col).cast("string").try_cast("int")


def starts_with_code(col: str | Column, prefix: str = "I") -> Column:
    """True when the code starts with ``prefix``: case-sensitive and untrimmed; NULL for a NULL code.

    Used as a filter, a NULL code is dropped, and the plain prefix test is pushed down to the
    Parquet scan, where row groups whose code range cannot match are skipped.
    """
    return as_column(col).startswith(prefix)


def code_category(col: str | Column, length: int = 3) -> Column:
    """The diagnosis category: the first ``length`` characters of the code as stored."""
    return F.substring(as_column(col), 1, length)


def recode(col: str | Column, mapping: Mapping, default) -> Column:
    """Map exact values to labels; anything else, NULL included, gives ``default``."""
    c = as_column(col)
    expr = None
    for value, label in mapping.items():
        expr = F.when(c == F.lit(value), F.lit(label)) if expr is None else expr.when(c == F.lit(value), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def sex_label_from_code(col: str | Column) -> Column:
    """Deaths store sex as a number: 1 men, 2 women, anything else unknown."""
    return recode(col, {1: MEN, 2: WOMEN}, UNKNOWN)


def harmonize_sex_label(col: str | Column) -> Column:
    """Discharges carry the singular catalog label; the summaries use the plural."""
    return recode(col, {"HOMBRE": MEN, "MUJER": WOMEN}, UNKNOWN)
