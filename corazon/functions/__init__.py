"""Column expressions shared by every pipeline. All are built-in Spark SQL functions, so they run
inside whole-stage code generation and never leave the JVM."""

from corazon.functions.ages import (
    AGE_BAND_LABELS,
    UNKNOWN_BAND,
    age_band,
    age_in_years,
    decode_packed_age,
    decode_packed_age_original,
)
from corazon.functions.codes import (
    code_category,
    harmonize_sex_label,
    lenient_int,
    recode,
    sentinel_to_null,
    sex_label_from_code,
    starts_with_code,
)
from corazon.functions.dates import DISCHARGE_DATE_FORMATS, date_from_parts, parse_date_formats

__all__ = [
    "AGE_BAND_LABELS",
    "DISCHARGE_DATE_FORMATS",
    "UNKNOWN_BAND",
    "age_band",
    "age_in_years",
    "code_category",
    "date_from_parts",
    "decode_packed_age",
    "decode_packed_age_original",
    "harmonize_sex_label",
    "lenient_int",
    "parse_date_formats",
    "recode",
    "sentinel_to_null",
    "sex_label_from_code",
    "starts_with_code",
]
