"""Column functions on hand-built rows, including the awkward values seen in the raw files."""

import datetime as dt

from pyspark.sql import functions as F

from corazon.functions import (
    AGE_BAND_LABELS,
    age_band,
    age_in_years,
    date_from_parts,
    decode_packed_age,
    decode_packed_age_original,
    harmonize_sex_label,
    lenient_int,
    parse_date_formats,
    sentinel_to_null,
    sex_label_from_code,
    starts_with_code,
)


def _map(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = ["007", " 12 ", "12.0", "4.5e1", "NA", "NULL", "", "3000000000", "+5", "-3", "09", None]
    assert _map(spark, values, lenient_int) == [7, 12, None, None, None, None, None, None, 5, -3, 9, None]


def test_parse_date_formats(spark):
    values = [
        "2020-03-04 10:11:12", "2020-03-04", "25/04/2020 08:30", "03/04/2020", "04/25/2020 08:30", "04/25/2020",
        "3/4/2021", "31/02/2020", "2020-03-04 10:11:12.000", "NA", " 2020-03-04", "", None,
    ]
    expected = [
        dt.date(2020, 3, 4), dt.date(2020, 3, 4), dt.date(2020, 4, 25), dt.date(2020, 4, 3), dt.date(2020, 4, 25),
        dt.date(2020, 4, 25), None, None, None, None, None, None, None,
    ]
    assert _map(spark, values, parse_date_formats) == expected


def test_date_from_parts(spark):
    rows = [(29, 2, 2024), (30, 2, 2023), (1, 13, 2023), (0, 5, 2020), (7, None, 2023), (31, 12, 1999)]
    df = spark.createDataFrame(rows, "d int, m int, y int")
    got = [r[0] for r in df.select(date_from_parts("d", "m", "y")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, dt.date(1999, 12, 31)]


def test_packed_age_rules(spark):
    values = [4001, 4120, 4121, 2005, 4998, 45, 30, 1000, 3999, None]
    assert _map(spark, values, decode_packed_age, "int") == [1, 120, None, 0, None, None, None, 0, 0, None]
    assert _map(spark, values, decode_packed_age_original, "int") == [1, 120, 121, None, 998, -3955, 0, None, None, 0]


def test_age_band(spark):
    values = [-1, 4, 5, 84, 85, 999, None, 42]
    assert _map(spark, values, age_band, "int") == ["0-4", "0-4", "5-9", "80-84", "85+", "85+", "DESCONOCIDO", "40-44"]
    assert len(AGE_BAND_LABELS) == 18 and AGE_BAND_LABELS[-1] == "85+"


def test_age_in_years(spark):
    df = spark.createDataFrame([(40, 3), (11, 2), (40, None), (None, 3), (999, 3)], "v int, u int")
    assert [r[0] for r in df.select(age_in_years("v", "u")).collect()] == [40, 0, 0, None, 999]


def test_sentinels_and_labels(spark):
    assert _map(spark, [99, 999, 9999, 98, None], sentinel_to_null, "int") == [None, None, None, 98, None]
    assert _map(spark, ["99", "NA", "0099"], sentinel_to_null) == [None, "NA", None]
    assert _map(spark, ["MUJER", "Mujer", None, "HOMBRE"], harmonize_sex_label) == [
        "MUJERES", "DESCONOCIDO", "DESCONOCIDO", "HOMBRES"]
    assert _map(spark, [1, 2, 9, None], sex_label_from_code, "int") == ["HOMBRES", "MUJERES", "DESCONOCIDO", "DESCONOCIDO"]
    assert _map(spark, ["I219", "i219", " I10X", None, "J189"], starts_with_code) == [True, False, False, None, False]


def test_layout_guard_never_changes_a_result(spark):
    """Random date-like texts parse the same with and without the length-and-separator guard."""
    import random

    from corazon.functions.dates import DISCHARGE_DATE_FORMATS

    rng = random.Random(11)
    pieces = ["2020", "1999", "03", "3", "12", "31", "29", "02", "13", "00", "-", "/", " ", ":", "08", "59", ".000", "24"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    texts += ["2020-02-29", "2021-02-29", "29/02/2020", "02/29/2020", "2020-03-04 23:59:59", "04/05/2023 00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    naive = F.coalesce(*[F.try_to_date("v", fmt) for fmt in DISCHARGE_DATE_FORMATS])
    mismatches = df.where(~parse_date_formats("v").eqNullSafe(naive)).count()
    parsed = df.where(parse_date_formats("v").isNotNull()).count()
    assert mismatches == 0 and parsed > 0


def test_lenient_int_matches_its_definition(spark):
    """Random short texts: an optional sign and decimal digits within 32 bits, surrounding blanks
    ignored, is an integer; anything else is NULL."""
    import random
    import re

    rng = random.Random(5)
    alphabet = "0123456789+- \t.eE" + "x"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(4000)]
    texts += ["2147483647", "2147483648", "-2147483648", "-2147483649", "0000000000000000042", "+0", "-0"]

    def expected(text):
        core = text.strip(" \t")
        if not re.fullmatch(r"[+-]?[0-9]+", core):
            return None
        value = int(core)
        return value if -(2**31) <= value < 2**31 else None

    got = _map(spark, texts, lenient_int)
    assert got == [expected(t) for t in texts]
