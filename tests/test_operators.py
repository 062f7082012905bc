"""DataFrame operators on hand-built rows, including repeated keys, NULLs and junk codes."""

import os

from pyspark.sql import functions as F

from corazon.functions import lenient_int
from corazon.operators import (
    CatalogLookup,
    add_label,
    bounded_broadcast,
    compute_once,
    sum_bands,
    union_by_name,
    unpivot_bands,
    uppercase_columns,
    write_partitioned,
)
from corazon.operators.reshape import POPULATION_BAND_COLUMNS, POPULATION_BANDS
from corazon.operators.series import with_previous_year
from corazon.plans.discharge_reports import stratified_discharge_sample
from tests.compare import rows_of_spark


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_add_label_fans_out_and_matches_by_value(spark):
    facts = spark.createDataFrame([("01",), ("1",), ("NULL",), (None,), ("2",), (" 2 ",)], "code string")
    entries = spark.createDataFrame([(1, "UNO"), (1, "UNO BIS"), (2, "DOS")], "key int, label string")
    labelled = add_label(facts, CatalogLookup("T", entries, 3), lenient_int("code"), "LABEL")
    got = sorted((r["code"] or "", r["LABEL"] or "") for r in labelled.collect())
    assert got == sorted([("01", "UNO"), ("01", "UNO BIS"), ("1", "UNO"), ("1", "UNO BIS"), ("NULL", ""), ("", ""),
                          ("2", "DOS"), (" 2 ", "DOS")])
    assert "BroadcastHashJoin" in _plan(labelled)


def test_bounded_broadcast_respects_the_bound(spark):
    small = spark.range(10)
    assert "ResolvedHint" in small.hint("broadcast")._jdf.queryExecution().analyzed().toString()
    hinted = bounded_broadcast(small, rows=10, max_rows=5)
    assert "broadcast" not in hinted._jdf.queryExecution().analyzed().toString().lower()


def test_union_and_names(spark):
    a = spark.createDataFrame([(1, "x")], "Id int, sexo string")
    b = spark.createDataFrame([(2,)], "ID int")
    unioned = union_by_name([uppercase_columns(a), b])
    assert unioned.columns == ["ID", "SEXO"]
    assert sorted((r["ID"], r["SEXO"]) for r in unioned.collect()) == [(1, "x"), (2, None)]


def test_band_sums_and_unpivot_keep_nulls(spark):
    cols = ", ".join(f"{c} bigint" for c in POPULATION_BAND_COLUMNS)
    rows = [("A", 10, *([1] * 17), None), ("A", None, *([2] * 17), None), ("B", 5, *([None] * 18))]
    df = spark.createDataFrame(rows, f"k string, POB_TOTAL bigint, {cols}")
    sums = {r["k"]: r for r in sum_bands(df, ["k"]).collect()}
    assert sums["A"]["POB_TOTAL"] == 10 and sums["A"]["0-4"] == 3 and sums["A"]["85+"] is None
    assert sums["B"]["0-4"] is None
    long = unpivot_bands(df, ["k"], POPULATION_BANDS, "POBLACION")
    assert long.count() == 18 * 3
    assert long.where(F.col("POBLACION").isNull()).count() == 2 + 18


def test_compute_once_keeps_rows_and_order(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, t string")
    out = compute_once(df, {"t": F.upper("t"), "n": F.length("t")})
    assert out.columns == ["id", "t", "n"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A", 1), (2, None, None), (3, "C", 1)]


def test_previous_year_is_the_calendar_year_before(spark):
    counts = spark.createDataFrame([(1, 2015, 10), (1, 2016, 12), (1, 2018, 7)], "k int, y int, v int")
    got = {r["y"]: r["p"] for r in with_previous_year(counts, ("k", "y"), "v", "p").collect()}
    assert got == {2015: None, 2016: 10, 2018: None}


def test_dynamic_partition_overwrite_keeps_other_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    first = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "s string, d int, v string")
    write_partitioned(first, path, ["s", "d"], replace_all=True)
    rerun = spark.createDataFrame([("a", 1, "z")], "s string, d int, v string")
    write_partitioned(rerun, path, ["s", "d"], replace_all=False)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("s", "d", "v").collect())
    assert got == [("a", 1, "z"), ("b", 1, "y")]


def test_sample_does_not_depend_on_partitioning(spark):
    rows = [(n % 500, 1, 2020, None, 60, "MUJERES", "I219", n) for n in range(20_000)]
    detail = spark.createDataFrame(rows, "ID int, ENTIDAD int, ANIO int, EGRESO date, EDAD int, SEXO string, AFECPRIN string, EXTRA int")
    one, other = (rows_of_spark(stratified_discharge_sample(detail.repartition(n))) for n in (2, 7))
    assert one == other and 140 <= sum(one.values()) <= 260
