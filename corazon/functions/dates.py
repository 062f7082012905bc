"""Date construction from separate parts and from text in drifting layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from corazon.functions._util import as_column

# Layouts seen in the yearly discharge files, tried in this order; the first that fits the whole
# text wins, so an ambiguous 03/04/2020 reads day-first.
DISCHARGE_DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm",
    "dd/MM/yyyy",
    "MM/dd/yyyy HH:mm",
    "MM/dd/yyyy",
)


FIXED_WIDTH_LETTERS = set("yMdHms")


def _shape_test(text: Column, fmt: str) -> Column | None:
    """For a fixed-width numeric layout, a cheap test that the text has its length and separators.

    Such a layout can only parse text of exactly its length, so other texts skip the (costly)
    failing parse attempt. Returns None for layouts of variable width.
    """
    if not all(ch in FIXED_WIDTH_LETTERS or not ch.isalpha() for ch in fmt) or "'" in fmt:
        return None
    test = F.length(text) == len(fmt)
    for pos, ch in enumerate(fmt):
        if ch not in FIXED_WIDTH_LETTERS:
            test = test & (F.substring(text, pos + 1, 1) == ch)
    return test


def parse_date_formats(col: str | Column, formats: Sequence[str] = DISCHARGE_DATE_FORMATS) -> Column:
    """The date of the first layout that parses the whole text, time of day dropped; else NULL.

    Parsing is strict: two-digit day and month, existing calendar dates, no surrounding spaces.
    Each value is only parsed with the layouts whose length and separators it has.
    """
    text = as_column(col).cast("string")
    attempts = []
    for fmt in formats:
        shape = _shape_test(text, fmt)
        parsed = F.try_to_date(text, fmt)
        attempts.append(parsed if shape is None else F.when(shape, parsed))
    return F.coalesce(*attempts)


def date_from_parts(day: str | Column, month: str | Column, year: str | Column) -> Column:
    """The calendar date of integer day, month and year parts.

    NULL when a part is NULL or the date does not exist (30 February, month 13, day 0); never
    raises, even with ANSI mode on.
    """
    d, m, y = as_column(day), as_column(month), as_column(year)
    valid_month = y.between(1, 9999) & m.between(1, 12)
    first_of_month = F.when(valid_month, F.make_date(y, m, F.lit(1)))
    valid_day = valid_month & d.between(1, F.dayofmonth(F.last_day(first_of_month)))
    return F.when(valid_day, F.make_date(y, m, d))
