"""Reports on a few made-up records whose results were worked out by hand."""

import datetime as dt

from corazon.plans import discharge_reports, quality
from corazon.sources.tables import LANDED_DISCHARGE_COLUMNS

OLD, NEW = dt.date(2026, 1, 15), dt.date(2026, 4, 8)
USUAL = {
    "FUENTE": "egresos_2023", "FECHA_CORTE": NEW, "INGRE": "2023-05-01", "EGRESO": "2023-05-03", "DIAS_ESTA": "2", "CVEEDAD": "3",
    "EDAD": "70", "NACIOEN": "2", "SEXO": "1", "ENTIDAD": "15", "MOTEGRE": "1", "AFECPRIN": "I219", "VEZ": "1", "MES_ESTADISTICO": "05",
}


def landed(spark, *records):
    """Landed discharge rows: each record differs from the usual one in the fields it names."""
    schema = ", ".join(f"{c} {'date' if c == 'FECHA_CORTE' else 'string'}" for c in LANDED_DISCHARGE_COLUMNS)
    return spark.createDataFrame([tuple({**USUAL, **r}[c] for c in LANDED_DISCHARGE_COLUMNS) for r in records], schema)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_changes_between_two_downloads(spark):
    old = [{"ID": "1"}, {"ID": "2", "EDAD": None}, {"ID": "3"}, {"ID": "4", "VEZ": None}, {"ID": "4", "VEZ": None}]
    new = [{"ID": "1"}, {"ID": "2", "SEXO": "2"}, {"ID": "4", "VEZ": None}, {"ID": "5"}, {"ID": "6"}]
    older = [{"ID": "7", "FECHA_CORTE": dt.date(2025, 1, 1)}, {"ID": "8", "FUENTE": "egresos_2024"}]  # neither is compared
    found = quality.discharge_snapshot_changes(landed(spark, *[{**r, "FECHA_CORTE": OLD} for r in old], *new, *older))
    assert rows(found) == [("egresos_2023", OLD, NEW, field, n) for field, n in (("ALTAS", 2), ("BAJAS", 1), ("EDAD", 1), ("SEXO", 1))]


def test_source_quality(spark):
    raw = landed(
        spark, {"ID": "1"}, {"ID": "1"}, {"ID": "2", "AFECPRIN": "J189"}, {"ID": "3", "EGRESO": "NA"}, {"ID": "4", "ENTIDAD": "33"},
        {"ID": "5", "ENTIDAD": None, "AFECPRIN": None}, {"ID": "6", "FECHA_CORTE": OLD},
    )
    found = {r["FECHA_CORTE"]: r.asDict() for r in quality.source_quality_report(raw).collect()}
    assert {k: v for k, v in found[NEW].items() if not k.startswith("F") or k.startswith("FILAS")} == {
        "FILAS": 6, "FILAS_I": 4, "EGRESO_INVALIDO": 1, "ENTIDAD_INVALIDA": 2, "REPETIDAS": 1, "ACEPTADAS": 2,
    }
    assert (found[OLD]["FILAS"], found[OLD]["ACEPTADAS"]) == (1, 1)
    assert [r["VECES"] for r in quality.duplicate_record_report(raw).collect()] == [2]


def test_late_and_rejected_discharges(spark):
    raw = landed(
        spark, {"ID": "1"}, {"ID": "2", "EGRESO": "2022-12-30"}, {"ID": "3", "EGRESO": "junk"}, {"ID": "4", "EDAD": "NA"},
        {"ID": "5", "ENTIDAD": "99"}, {"ID": "6", "INGRE": "", "ENTIDAD": "99"}, {"ID": "7", "ENTIDAD": "x", "AFECPRIN": "J1"},
    )
    assert rows(quality.late_discharge_report(raw)) == [("egresos_2023", -1, 1), ("egresos_2023", 0, 5)]
    assert {r["ID"]: r["MOTIVO"] for r in quality.discharge_quarantine(raw).collect()} == {
        "3": "EGRESO_INVALIDO", "4": "EDAD_NULA", "5": "ENTIDAD_FUERA", "6": "INGRE_INVALIDO",
    }


def test_death_records_with_gaps(spark):
    schema = "ANIO_REGIS int, ENT_RESID int, DIA_OCURR int, MES_OCURR int, ANIO_OCUR int, DIA_NACIM int, MES_NACIM int, ANIO_NACIM int, EDAD int, SEXO int"
    deaths = spark.createDataFrame([
        (2020, 15, 1, 2, 2020, 3, 4, 1950, 4069, 1),
        (2020, 15, 99, 2, 2020, 3, 99, 1950, 4069, 2),
        (2020, 15, 1, 2, 2020, 3, 4, None, 4998, 9),
        (2020, 15, 1, 2, 2020, 3, 4, 1950, 3001, None),
    ], schema)
    (found,) = quality.death_record_completeness(deaths).collect()
    assert tuple(found) == (2020, 15, 4, 1, 2, 1, 2, 1, 0.25)


def test_counts_over_time(spark):
    stays = [(n, 15, 2020, cause, f"2020-0{month}-10", f"2020-0{month}-12", days) for n, (cause, month, days) in enumerate(
        [("I10", 1, 2), ("I10", 1, 2), ("I20", 1, 9), ("I21", 3, None), ("I22", 3, 400), ("I10", 3, 1)])]
    stays += [(10, 15, 2021, "I10", "2021-01-09", "2021-01-05", 4), (11, 15, 2023, "I10", "2023-01-01", "2023-01-05", 4)]
    detail = spark.createDataFrame(stays, "ID int, ENTIDAD int, ANIO int, AFECPRIN string, INGRE string, EGRESO string, DIAS_ESTA int")
    detail = detail.selectExpr("ID", "ENTIDAD", "ANIO", "AFECPRIN", "date(INGRE) INGRE", "date(EGRESO) EGRESO", "DIAS_ESTA", "'x' DESCRIPCION_CAUSA")
    assert rows(discharge_reports.monthly_discharge_trend(detail)) == [(2020, 1, 3, 3), (2020, 3, 3, 6), (2021, 1, 1, 1), (2023, 1, 1, 1)]
    assert rows(discharge_reports.discharge_year_over_year(detail)) == [
        (15, 2020, 6, None, None), (15, 2021, 1, 6, -5 / 6), (15, 2023, 1, None, None)]
    top = discharge_reports.top_causes_by_state(detail.where("ANIO = 2020"), top=2).select("AFECPRIN", "EGRESOS", "RANGO")
    assert rows(top) == [("I10", 3, 1), ("I20", 1, 2), ("I21", 1, 2), ("I22", 1, 2)]
    conflicts = discharge_reports.discharge_date_conflicts(detail).select("ID", "TIPO")
    assert rows(conflicts) == [(10, "ORDEN"), (2, "DIAS"), (4, "DIAS")]


def test_repeated_rows_are_counted_by_hash_first(spark):
    found = landed(spark, *[{"ID": "1", "VEZ": None}] * 3, {"ID": "1", "VEZ": ""}, {"ID": "2"}, *[{"ID": "3", "FECHA_CORTE": OLD}] * 2, {"ID": "3"})
    report = quality.duplicate_record_report(found)
    assert rows(report.select("ID", "FECHA_CORTE", "VEZ", "VECES")) == [("1", NEW, None, 3), ("3", OLD, "1", 2)]
    assert "LeftSemi" in report._jdf.queryExecution().executedPlan().toString()  # only repeated hashes are compared in full


def test_quality_counts_every_copy(spark):
    report = quality.source_quality_report(landed(spark, *[{"ID": "1", "EGRESO": "?"}] * 3, {"ID": "2", "ENTIDAD": "40"}, {"ID": "3"}, {"ID": "4", "AFECPRIN": "A09", "FECHA_CORTE": OLD}))
    assert rows(report) == [("egresos_2023", OLD, 1, 0, 0, 0, 0, 0), ("egresos_2023", NEW, 5, 5, 3, 1, 2, 1)]
    # Whole rows are grouped for the repeats alone, after most of them are gone.
    assert "LeftSemi" in report._jdf.queryExecution().executedPlan().toString()
