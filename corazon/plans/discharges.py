"""Hospital discharges: from landed raw rows to the labelled detail and the summary counts.

Raw discharge rows keep every field as text, exactly as read from the yearly files. The detail
keeps heart-disease discharges (main diagnosis starting with ``I``) with usable dates, an age and a
state inside the country, types the numeric fields, labels the codes from the catalogs and adds
the age band. The summary counts detail rows by state, discharge year, sex and age band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.functions import (
    age_band,
    age_in_years,
    harmonize_sex_label,
    lenient_int,
    parse_date_formats,
    starts_with_code,
)
from corazon.operators import add_label, bounded_broadcast, compute_once, ensure_columns
from corazon.sources.catalogs import DISCHARGE_REASON, MONTHS, OCCASION, SEX, YES_NO, Catalogs
from corazon.sources.tables import DISCHARGE_FIELDS, SNAPSHOT, SOURCE

HEART_PREFIX = "I"
# State codes inside the country; 33 and above are abroad or unknown.
STATE_RANGE = (1, 32)
INT_FIELDS = ("ID", "DIAS_ESTA", "CVEEDAD", "EDAD", "ENTIDAD", "VEZ", "MES_ESTADISTICO")

DETAIL_COLUMNS = (
    "ID", "ENTIDAD", "NOMBRE_ENTIDAD", "ANIO", "MES_EGRESO", "INGRE", "EGRESO", "DIAS_ESTA", "EDAD",
    "RANGO_EDAD", "SEXO", "NACIO_EN_HOSPITAL", "MOTIVO_EGRESO", "VEZ_EGRESO", "AFECPRIN", "DESCRIPCION_CAUSA",
)
SUMMARY_KEYS = {"ENTIDAD": "ID_ESTADO", "NOMBRE_ENTIDAD": "ESTADO", "ANIO": "ANIO_ANALISIS", "SEXO": "SEXO",
                "RANGO_EDAD": "RANGO_EDAD"}
# Write order of the detail table; the trailing keys only split large groups across tasks.
DETAIL_ORDER = ("ANIO", "NOMBRE_ENTIDAD", "MES_EGRESO")
DETAIL_ORDER_TIEBREAK = ("ENTIDAD", "EGRESO", "ID")


def latest_snapshot(rows: DataFrame) -> DataFrame:
    """Rows of the newest snapshot (greatest FECHA_CORTE) of each source (FUENTE).

    The newest date per source is a tiny aggregate over two pruned columns with one row per
    source. It is counted first and broadcast when within the bound, so the rows themselves are
    never shuffled and a source holding most of the rows cannot overload one task; past the bound
    the semi-join shuffles and adaptive execution splits skewed partitions.
    """
    newest = rows.groupBy(SOURCE).agg(F.max(SNAPSHOT).alias(SNAPSHOT))
    newest = bounded_broadcast(newest, newest.count())
    return rows.join(newest, [SOURCE, SNAPSHOT], "left_semi").select(*rows.columns)


def typed_discharges(rows: DataFrame) -> DataFrame:
    """Every raw row with dates parsed, integers cast and ``ANIO`` from the discharge date."""
    r = ensure_columns(rows, DISCHARGE_FIELDS)
    # Dates are parsed once per row even though the validation filter reads them again.
    dated = compute_once(r, {"INGRE": parse_date_formats("INGRE"), "EGRESO": parse_date_formats("EGRESO")})
    return dated.withColumns({c: lenient_int(c) for c in INT_FIELDS}).withColumn("ANIO", F.year("EGRESO"))


def is_valid_discharge():
    """Validation of a typed discharge: state, age and both dates present, state inside the country."""
    return (
        F.col("ENTIDAD").isNotNull()
        & F.col("EDAD").isNotNull()
        & F.col("EGRESO").isNotNull()
        & F.col("INGRE").isNotNull()
        & F.col("ENTIDAD").between(*STATE_RANGE)
    )


def discharge_records(rows: DataFrame) -> DataFrame:
    """Typed, validated heart-disease discharges, before any catalog lookup."""
    heart = ensure_columns(rows, DISCHARGE_FIELDS).where(starts_with_code("AFECPRIN", HEART_PREFIX))
    return (
        typed_discharges(heart)
        .where(is_valid_discharge())
        .withColumn("EDAD", age_in_years("EDAD", "CVEEDAD"))
    )


def label_discharges(records: DataFrame, catalogs: Catalogs, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add the seven catalog labels and the age band, in the detail table's column order.

    Text codes match a catalog key when their integer value equals it ('01' matches 1). Columns
    named in ``carry`` are kept after the detail columns.
    """
    df = add_label(records, catalogs.icd10, F.col("AFECPRIN"), "DESCRIPCION_CAUSA")
    df = add_label(df, catalogs.code(YES_NO), lenient_int("NACIOEN"), "NACIO_EN_HOSPITAL")
    df = add_label(df, catalogs.code(SEX), lenient_int("SEXO"), "SEXO_CATALOGO")
    df = add_label(df, catalogs.states, F.col("ENTIDAD"), "NOMBRE_ENTIDAD")
    df = add_label(df, catalogs.code(DISCHARGE_REASON), lenient_int("MOTEGRE"), "MOTIVO_EGRESO")
    df = add_label(df, catalogs.code(OCCASION), F.col("VEZ"), "VEZ_EGRESO")
    df = add_label(df, catalogs.code(MONTHS), F.col("MES_ESTADISTICO"), "MES_EGRESO")
    return df.withColumns(
        {"RANGO_EDAD": age_band("EDAD"), "SEXO": harmonize_sex_label("SEXO_CATALOGO")}
    ).select(*DETAIL_COLUMNS, *carry)


def discharge_detail(rows: DataFrame, catalogs: Catalogs, carry: tuple[str, ...] = ()) -> DataFrame:
    """The labelled heart-disease discharge detail of the given raw rows (one row per kept row)."""
    return label_discharges(discharge_records(rows), catalogs, carry)


def order_detail_for_write(detail: DataFrame) -> DataFrame:
    """Global order of the written detail: year, state name, month label, NULLs first.

    Extra trailing keys, ending with each row's position in its input split, let the range
    partitioner split a large (year, state, month) group, even one made of identical copies. The sort
    samples its input before it shuffles; an exchange of the kept rows just before it lets both passes
    read that, instead of scanning, parsing and labelling the raw rows twice.
    """
    keys = [F.col(c).asc_nulls_first() for c in DETAIL_ORDER + DETAIL_ORDER_TIEBREAK]
    return detail.hint("rebalance").orderBy(*keys, F.monotonically_increasing_id())


def discharge_summary(detail: DataFrame) -> DataFrame:
    """Detail rows counted by state, state name, year, sex and band (NULL names form a group)."""
    counted = detail.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("TOTAL_EGRESOS"))
    return counted.withColumnsRenamed(SUMMARY_KEYS).select(*SUMMARY_KEYS.values(), "TOTAL_EGRESOS")
