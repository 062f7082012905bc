"""Data-quality reports: label mappings, catalog keys, unmatched codes, repeats, per-source
validation counts, late rows and the quarantine of rejected records.

Reports over record-level rows aggregate first (with map-side partial aggregation), so a hot key
or a heavily repeated row is collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corazon.functions import (
    decode_packed_age,
    harmonize_sex_label,
    lenient_int,
    parse_date_formats,
    sentinel_to_null,
    sex_label_from_code,
    starts_with_code,
)
from corazon.operators import add_label, bounded_broadcast, compute_once
from corazon.plans.discharges import STATE_RANGE, is_valid_discharge, typed_discharges
from corazon.plans.mortality import BIRTH_DATE_PARTS, DEATH_DATE_PARTS
from corazon.sources.catalogs import (
    DEATH_TYPE,
    DISCHARGE_REASON,
    ICD10_NAME,
    MONTHS,
    OCCASION,
    SEX,
    STATES_NAME,
    YES_NO,
    Catalogs,
)
from corazon.sources.tables import LANDED_DISCHARGE_COLUMNS, SNAPSHOT, SOURCE

# Most row hashes, of eight bytes each, that are shipped whole to every executor.
MAX_HASHES = 2_000_000

DEATHS_SUBJECT = "DEFUNCIONES"
DISCHARGES_SUBJECT = "EGRESOS"

# Coded columns of each subject and the catalog their codes are looked up in.
DEATH_LOOKUPS = (("CAUSA_DEF", ICD10_NAME), ("TIPO_DEFUN", DEATH_TYPE), ("ENT_RESID", STATES_NAME))
DISCHARGE_LOOKUPS = (
    ("AFECPRIN", ICD10_NAME), ("NACIOEN", YES_NO), ("SEXO", SEX), ("ENTIDAD", STATES_NAME),
    ("MOTEGRE", DISCHARGE_REASON), ("VEZ", OCCASION), ("MES_ESTADISTICO", MONTHS),
)


def sex_label_recode(deaths: DataFrame, discharges: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Each raw sex value of each subject with its harmonised label and row count."""
    death_values = deaths.groupBy(F.col("SEXO").cast("string").alias("SEXO_CRUDO")).agg(
        F.count(F.lit(1)).alias("FILAS")
    ).select(F.lit(DEATHS_SUBJECT).alias("SUJETO"), "SEXO_CRUDO",
             sex_label_from_code(F.col("SEXO_CRUDO").cast("int")).alias("SEXO"), "FILAS")
    stay_values = discharges.groupBy(F.col("SEXO").alias("SEXO_CRUDO")).agg(F.count(F.lit(1)).alias("FILAS"))
    labelled = add_label(stay_values, catalogs.code(SEX), lenient_int("SEXO_CRUDO"), "__label")
    stay_values = labelled.select(F.lit(DISCHARGES_SUBJECT).alias("SUJETO"), "SEXO_CRUDO",
                                  harmonize_sex_label("__label").alias("SEXO"), "FILAS")
    return death_values.unionByName(stay_values)


def catalog_key_duplicates(entries: DataFrame) -> DataFrame:
    """Catalog keys listed more than once, with their entry count and sorted distinct labels."""
    grouped = entries.groupBy("CATALOGO", "CLAVE").agg(
        F.count(F.lit(1)).alias("ENTRADAS"), F.sort_array(F.collect_set("DESCRIP")).alias("ETIQUETAS")
    )
    return grouped.where(F.col("ENTRADAS") > 1)


def _catalog_keys(catalogs: Catalogs) -> tuple[DataFrame, int]:
    """Every lookup key as text, tagged with its catalog, and the total number of entries."""
    parts = [(STATES_NAME, catalogs.states), (ICD10_NAME, catalogs.icd10)] + list(catalogs.codes.items())
    keys = None
    rows = 0
    for name, lookup in parts:
        frame = lookup.entries.select(F.lit(name).alias("__cat"), F.col("key").cast("string").alias("__key"))
        keys = frame if keys is None else keys.unionByName(frame)
        rows += lookup.rows
    return keys.distinct(), rows


def unmatched_codes_report(death_records: DataFrame, discharge_records: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Fact codes that find no catalog key, per subject and column, with row counts.

    Each record is turned into one (column, code) pair per looked-up column; pairs are counted
    before the anti-join, so only distinct codes meet the catalog.
    """

    def pairs(records: DataFrame, subject: str, lookups, int_coded: set[str]) -> DataFrame:
        items = []
        for column, catalog in lookups:
            text = F.col(column).cast("string")
            key = text if column not in int_coded else lenient_int(column).cast("string")
            items.append(F.struct(F.lit(column).alias("c"), F.lit(catalog).alias("k"), text.alias("v"),
                                  key.alias("m")))
        exploded = records.select(F.explode(F.array(*items)).alias("p"))
        return exploded.groupBy(
            F.lit(subject).alias("SUJETO"), F.col("p.c").alias("COLUMNA"), F.col("p.v").alias("CODIGO"),
            F.col("p.k").alias("__cat"), F.col("p.m").alias("__match"),
        ).agg(F.count(F.lit(1)).alias("FILAS"))

    death_pairs = pairs(death_records, DEATHS_SUBJECT, DEATH_LOOKUPS, set())
    stay_pairs = pairs(discharge_records, DISCHARGES_SUBJECT, DISCHARGE_LOOKUPS, {"NACIOEN", "SEXO", "MOTEGRE"})
    keys, rows = _catalog_keys(catalogs)
    keys = bounded_broadcast(keys, rows)
    counted = death_pairs.unionByName(stay_pairs)
    cond = (F.col("__cat") == F.col("k_cat")) & (F.col("__match") == F.col("k_key"))
    unmatched = counted.join(keys.select(F.col("__cat").alias("k_cat"), F.col("__key").alias("k_key")), cond, "left_anti")
    return unmatched.groupBy("SUJETO", "COLUMNA", "CODIGO").agg(F.sum("FILAS").alias("FILAS"))


def duplicate_record_report(rows: DataFrame) -> DataFrame:
    """Rows occurring two or more times in identical form (NULL equal to NULL), with their count.

    Hashes of rows are counted first, which takes a fraction of the memory of counting rows. Only rows
    whose hash comes more than once are then compared in full.
    """
    columns = [c for c in LANDED_DISCHARGE_COLUMNS if c in rows.columns]
    hashed = rows.select(*columns, F.xxhash64(*columns).alias("__hash"))
    repeated = hashed.groupBy("__hash").count().where(F.col("count") > 1).select("__hash").checkpoint()
    suspects = hashed.join(bounded_broadcast(repeated, repeated.count(), MAX_HASHES), "__hash", "left_semi")
    return suspects.groupBy(*columns).agg(F.count(F.lit(1)).alias("VECES")).where(F.col("VECES") >= 2)


def source_quality_report(rows: DataFrame) -> DataFrame:
    """Per source and snapshot: rows, heart-disease rows, unusable dates and states, repeats and
    the heart-disease rows the detail would accept.

    Repeats come from ``duplicate_record_report``: all occurrences of a row but one.
    """
    typed = typed_discharges(rows)
    heart = starts_with_code("AFECPRIN")
    bad_state = ~F.coalesce(F.col("ENTIDAD").between(*STATE_RANGE), F.lit(False))
    counts = typed.groupBy(SOURCE, SNAPSHOT).agg(
        F.count(F.lit(1)).alias("FILAS"),
        F.count_if(heart).alias("FILAS_I"),
        F.count_if(F.col("EGRESO").isNull()).alias("EGRESO_INVALIDO"),
        F.count_if(bad_state).alias("ENTIDAD_INVALIDA"),
        F.lit(0).cast("bigint").alias("REPETIDAS"),
        F.count_if(heart & F.coalesce(is_valid_discharge(), F.lit(False))).alias("ACEPTADAS"),
    )
    repeats = duplicate_record_report(rows).groupBy(SOURCE, SNAPSHOT).agg(F.sum(F.col("VECES") - 1).alias("REPETIDAS"))
    both = counts.unionByName(repeats, allowMissingColumns=True)
    return both.groupBy(SOURCE, SNAPSHOT).agg(*[F.sum(c).alias(c) for c in counts.columns[2:]])


def late_discharge_report(rows: DataFrame) -> DataFrame:
    """Discharges whose year differs from the year of the file that delivered them."""
    file_year = F.regexp_extract(SOURCE, r"egresos_(\d+)", 1).try_cast("int")
    parsed = compute_once(rows.select(SOURCE, "EGRESO"), {"__anio": F.year(parse_date_formats("EGRESO"))})
    dated = parsed.select(SOURCE, (F.col("__anio") - file_year).alias("DESFASE"), "__anio")
    return dated.where(F.col("__anio").isNotNull()).groupBy(SOURCE, "DESFASE").agg(
        F.count(F.lit(1)).alias("EGRESOS")
    )


def discharge_quarantine(rows: DataFrame) -> DataFrame:
    """Heart-disease discharges the detail drops, each with the first rule it breaks; raw text kept."""
    heart = rows.where(starts_with_code("AFECPRIN"))
    raw = heart.select(*[F.col(c).alias(f"__raw_{c}") for c in ("ID", "EGRESO", "ENTIDAD")], *heart.columns)
    typed = typed_discharges(raw)
    reason = (
        F.when(F.col("ENTIDAD").isNull(), "ENTIDAD_NULA")
        .when(F.col("EDAD").isNull(), "EDAD_NULA")
        .when(F.col("EGRESO").isNull(), "EGRESO_INVALIDO")
        .when(F.col("INGRE").isNull(), "INGRE_INVALIDO")
        .when(~F.col("ENTIDAD").between(*STATE_RANGE), "ENTIDAD_FUERA")
    )
    flagged = typed.select(
        SOURCE, SNAPSHOT, F.col("__raw_ID").alias("ID"), F.col("__raw_EGRESO").alias("EGRESO"),
        F.col("__raw_ENTIDAD").alias("ENTIDAD"), reason.alias("MOTIVO"),
    )
    return flagged.where(F.col("MOTIVO").isNotNull())


def _unknown_date(parts) -> Column:
    gap = F.lit(False)
    for part in parts:
        gap = gap | sentinel_to_null(part).isNull()
    return gap


def death_record_completeness(deaths: DataFrame) -> DataFrame:
    """Per registration year and state of residence, how many death records carry unknown values.

    Every cause counts. A date is unknown when one of its parts is NULL or an unknown code (99, 999,
    9999); an age when its packed code does not decode; a sex when it is neither 1 nor 2.
    COMPLETAS counts records with none of these gaps.
    """
    flags = deaths.select(
        "ANIO_REGIS", "ENT_RESID",
        _unknown_date(DEATH_DATE_PARTS).alias("f_ocurr"),
        _unknown_date(BIRTH_DATE_PARTS).alias("f_nacim"),
        decode_packed_age("EDAD").isNull().alias("f_edad"),
        (~F.coalesce(F.col("SEXO").isin(1, 2), F.lit(False))).alias("f_sexo"),
    )
    complete = ~(F.col("f_ocurr") | F.col("f_nacim") | F.col("f_edad") | F.col("f_sexo"))
    counts = flags.groupBy("ANIO_REGIS", "ENT_RESID").agg(
        F.count(F.lit(1)).alias("FILAS"),
        F.count(F.when(F.col("f_ocurr"), 1)).alias("FECHA_OCURR_DESCONOCIDA"),
        F.count(F.when(F.col("f_nacim"), 1)).alias("FECHA_NACIM_DESCONOCIDA"),
        F.count(F.when(F.col("f_edad"), 1)).alias("EDAD_DESCONOCIDA"),
        F.count(F.when(F.col("f_sexo"), 1)).alias("SEXO_DESCONOCIDO"),
        F.count(F.when(complete, 1)).alias("COMPLETAS"),
    )
    return counts.withColumn("PROPORCION_COMPLETAS", F.col("COMPLETAS") / F.col("FILAS"))


def discharge_snapshot_changes(rows: DataFrame) -> DataFrame:
    """What the newest download of each source changed against the download before it.

    Each of the two snapshots is reduced to one row per record id (the greatest by its field
    values, as in the merged current table). Ids in both are compared field by field, NULL equal to
    NULL: CAMPO names a field and CAMBIOS counts ids whose value changed. CAMPO 'ALTAS' counts ids
    only in the newer snapshot, 'BAJAS' ids only in the older one. Fields without changes and
    sources landed once give no rows.
    """
    fields = list(LANDED_DISCHARGE_COLUMNS[3:])
    # One row per landed snapshot, ranked newest first within its source: a small table.
    snapshots = rows.select(SOURCE, SNAPSHOT).distinct().withColumn(
        "__rank", F.row_number().over(Window.partitionBy(SOURCE).orderBy(F.col(SNAPSHOT).desc()))
    ).where(F.col("__rank") <= 2)
    compared = snapshots.groupBy(SOURCE).agg(
        F.max(F.when(F.col("__rank") == 2, F.col(SNAPSHOT))).alias("FECHA_ANTERIOR"),
        F.max(F.when(F.col("__rank") == 1, F.col(SNAPSHOT))).alias("FECHA_NUEVA"),
    ).where(F.col("FECHA_ANTERIOR").isNotNull())
    landed = snapshots.count()
    snapshots = bounded_broadcast(snapshots, landed)
    tagged = rows.join(snapshots, [SOURCE, SNAPSHOT]).select(SOURCE, "ID", "__rank", *fields)
    version = F.struct(*fields)
    per_key = tagged.groupBy(SOURCE, "ID").agg(
        F.max(F.when(F.col("__rank") == 1, version)).alias("new"), F.max(F.when(F.col("__rank") == 2, version)).alias("old")
    )
    in_both = F.col("new").isNotNull() & F.col("old").isNotNull()
    changed = {f: in_both & ~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}")) for f in fields}
    changed |= {"ALTAS": F.col("old").isNull(), "BAJAS": F.col("new").isNull()}
    totals = per_key.groupBy(SOURCE).agg(*[F.count_if(found).alias(name) for name, found in changed.items()])
    counts = totals.unpivot([SOURCE], list(changed), "CAMPO", "CAMBIOS").where("CAMBIOS > 0")
    labelled = counts.join(bounded_broadcast(compared, landed), SOURCE)
    return labelled.select(SOURCE, "FECHA_ANTERIOR", "FECHA_NUEVA", "CAMPO", "CAMBIOS")
