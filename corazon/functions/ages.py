"""Ages: packed death ages, value-plus-unit discharge ages and five-year bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corazon.functions._util import as_column

BAND_WIDTH = 5
OPEN_BAND_START = 85
# '0-4', '5-9', ... '80-84', '85+': eighteen five-year bands, the last one open-ended.
AGE_BAND_LABELS = tuple(f"{lo}-{lo + BAND_WIDTH - 1}" for lo in range(0, OPEN_BAND_START, BAND_WIDTH)) + (
    f"{OPEN_BAND_START}+",
)
UNKNOWN_BAND = "DESCONOCIDO"

# Packed death ages: the first digit is the unit (1 hours, 2 days, 3 months, 4 years).
YEARS_BASE = 4000
MAX_AGE_YEARS = 120
SUB_YEAR_RANGE = (1000, 3999)

# Discharge age unit code meaning "years".
YEARS_UNIT = 3


def age_band(col: str | Column) -> Column:
    """Five-year band label of an age in years.

    Negative ages fall in '0-4', 85 and over in '85+', and a NULL age is 'DESCONOCIDO'.
    """
    age = as_column(col)
    index = F.least(F.greatest(F.floor(age / BAND_WIDTH), F.lit(0)), F.lit(len(AGE_BAND_LABELS) - 1))
    labels = F.array(*[F.lit(x) for x in AGE_BAND_LABELS])
    return F.when(age.isNull(), F.lit(UNKNOWN_BAND)).otherwise(F.element_at(labels, (index + 1).cast("int")))


def decode_packed_age(col: str | Column) -> Column:
    """Age in years of a packed death age.

    4000-4120 give the value minus 4000; 1000-3999 (hours, days, months) give 0; anything else,
    such as the unknown code 4998, gives NULL.
    """
    code = as_column(col)
    return (
        F.when(code.between(YEARS_BASE, YEARS_BASE + MAX_AGE_YEARS), code - YEARS_BASE)
        .when(code.between(*SUB_YEAR_RANGE), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def decode_packed_age_original(col: str | Column) -> Column:
    """The packed-age rule of the first published tables, kept to reproduce them.

    If the decimal text starts with '4' the value minus 4000 (so 4998 is 998 and 45 is -3955);
    else a value over 120 is NULL; anything else is 0.
    """
    code = as_column(col)
    return (
        F.when(code.cast("string").startswith("4"), code - YEARS_BASE)
        .when(code > MAX_AGE_YEARS, F.lit(None).cast("int"))
        .otherwise(F.lit(0))
    )


def age_in_years(value: str | Column, unit: str | Column, years_unit: int = YEARS_UNIT) -> Column:
    """Whole years from a discharge age and its unit: the value when the unit is years, else 0.

    A NULL value stays NULL; a NULL or other unit gives 0. No unknown-value cleaning is applied.
    """
    v, u = as_column(value), as_column(unit)
    return F.when(v.isNull(), F.lit(None).cast("int")).when(u == years_unit, v).otherwise(F.lit(0))
