"""Physical-plan properties the jobs rely on at scale."""

import os

from pyspark.sql import functions as F

from corazon.plans import discharges, mortality, population
from corazon.sources.catalogs import Catalogs


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _raw(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_discharge_detail_pushes_prefix_and_broadcasts_lookups(spark, small_dir):
    catalogs = Catalogs.read(spark, small_dir)
    detail = discharges.discharge_detail(discharges.latest_snapshot(_raw(spark, small_dir, "egresos")), catalogs)
    plan = _plan(detail)
    assert "StringStartsWith(AFECPRIN,I)" in plan
    assert plan.count("BroadcastHashJoin") >= 8  # seven catalog lookups and the snapshot choice
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_death_detail_pushes_filters(spark, small_dir):
    detail = mortality.mortality_detail(_raw(spark, small_dir, "defunciones"), Catalogs.read(spark, small_dir))
    plan = _plan(detail)
    assert "StringStartsWith(CAUSA_DEF,I)" in plan and "LessThanOrEqual(ENT_RESID,32)" in plan


def test_population_bands_summed_before_unpivot(spark, small_dir):
    by_age = population.population_by_age(_raw(spark, small_dir, "poblacion"), Catalogs.read(spark, small_dir))
    plan = _plan(by_age)
    assert plan.index("Expand") < plan.index("HashAggregate")  # Expand sits above (after) the aggregate
    assert "POB_TOTAL" not in plan.split("ReadSchema: ")[1].split("\n")[0]


def test_identical_copies_spread_over_sort_partitions(spark):
    copies = spark.range(20000).select(
        F.lit(2020).alias("ANIO"), F.lit("X").alias("NOMBRE_ENTIDAD"), F.lit("ENERO").alias("MES_EGRESO"),
        F.lit(1).alias("ENTIDAD"), F.lit(None).cast("date").alias("EGRESO"), F.lit(7).alias("ID"),
    ).repartition(4)
    ordered = discharges.order_detail_for_write(copies)
    # Tiny test data would be merged into one partition by adaptive coalescing; look at the split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = ordered.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 20000


def test_dates_parsed_once_below_the_validation_filter(spark, small_dir):
    records = discharges.discharge_records(_raw(spark, small_dir, "egresos"))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    date_filters = [line for line in plan.splitlines() if "Filter" in line and "isnotnull(EGRESO" in line]
    assert date_filters and all("coalesce" not in line for line in date_filters)
    assert "Generate inline" in plan
