"""Bronze landing by snapshot, the merged current table and the partitioned detail write."""

import os

import pandas as pd
from pyspark.sql import functions as F
from corazon.sources import snapshots
from corazon.sources.tables import LANDED_DISCHARGE_COLUMNS
from tests.compare import rows_of_spark


def test_bronze_rerun_replaces_only_its_snapshot(spark, small_dir, scratch):
    rows = spark.read.parquet(os.path.join(small_dir, "egresos.parquet"))
    path = os.path.join(scratch, "bronze")
    snapshots.land_snapshot(rows, path, replace_all=True)
    newest = rows.agg(F.max("FECHA_CORTE")).first()[0]
    snapshots.land_snapshot(rows.where(F.col("FECHA_CORTE") == newest), path)
    snapshots.land_snapshot(rows.where(F.col("FECHA_CORTE") == newest), path)
    assert rows_of_spark(snapshots.read_bronze(spark, path)) == rows_of_spark(rows.select(*LANDED_DISCHARGE_COLUMNS))


def _expected_upsert(pdf: pd.DataFrame) -> set:
    order = list(LANDED_DISCHARGE_COLUMNS[3:])
    best = {}
    for rec in pdf.to_dict("records"):
        key = (rec["FUENTE"], rec["ID"])
        rank = (rec["FECHA_CORTE"], *[(v is not None, v or "") for v in (rec[c] for c in order)])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, rec)
    return {tuple(str(r[c]) if c == "FECHA_CORTE" else r[c] for c in LANDED_DISCHARGE_COLUMNS) for _, r in best.values()}


def test_an_old_snapshot_merged_again_keeps_newer_values(spark, scratch):
    columns = "FUENTE string, ID string, FECHA_CORTE string, VALOR string"
    january = spark.createDataFrame([("0123", "1", "2026-01-15", "viejo"), ("0123", "2", "2026-01-15", "solo enero")], columns)
    february = spark.createDataFrame([("0123", "1", "2026-02-15", "nuevo")], columns)
    table = snapshots.MergedTable(spark, os.path.join(scratch, "merged"))
    for rows in (january, february, january):
        merged = snapshots.merge_snapshots_into(table, rows, ("FUENTE", "ID"), ("VALOR",))
    assert {(r["ID"], r["VALOR"]) for r in merged.collect()} == {("1", "nuevo"), ("2", "solo enero")}


def test_a_merge_rewrites_only_the_sources_that_arrived(spark, scratch):
    columns = "FUENTE string, ID string, FECHA_CORTE string, VALOR string"
    path = os.path.join(scratch, "merged")
    table = snapshots.MergedTable(spark, path)

    def merge(source, day):
        rows = spark.createDataFrame([(source, "1", f"2026-01-{day:02}", f"v{day}")], columns)
        merged = snapshots.merge_snapshots_into(table, rows, ("FUENTE", "ID"), ("VALOR",))
        return {r["FUENTE"]: r["VALOR"] for r in merged.collect()}

    merge("a", 1)
    untouched = sorted(os.listdir(os.path.join(path, "FUENTE=a", "copy=1")))
    for day in range(2, 7):
        assert merge("b", day) == {"a": "v1", "b": f"v{day}"}
    assert sorted(os.listdir(os.path.join(path, "FUENTE=a", "copy=1"))) == untouched
    assert sorted(os.listdir(os.path.join(path, "FUENTE=b"))) == ["copy=0", "copy=1"]


def test_a_large_snapshot_is_written_by_several_tasks(spark, small_dir, scratch):
    rows = spark.read.parquet(os.path.join(small_dir, "egresos.parquet")).where("FUENTE = 'egresos_2024'").coalesce(1)  # all read by one task
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        snapshots.land_snapshot(rows, scratch, replace_all=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(scratch).inputFiles()) > rows.select("FECHA_CORTE").distinct().count()
    assert rows_of_spark(snapshots.read_bronze(spark, scratch)) == rows_of_spark(rows.select(*LANDED_DISCHARGE_COLUMNS))
