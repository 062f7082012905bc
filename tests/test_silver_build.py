"""The one-run build writes six tables whose counts match the individual jobs, and reruns alike."""

from corazon.jobs import silver


def test_silver_layer_build_counts_and_rerun(spark, small_dir):
    first = {r["TABLA"]: r["FILAS"] for r in silver.silver_layer_build(spark, small_dir).collect()}
    assert set(first) == {
        "mortalidad_inegi_per_people", "mortalidad_inegi", "poblacion_conapo_total_population", "poblacion_conapo",
        "egresos_dgis_per_people", "egresos_dgis",
    }
    assert first["mortalidad_inegi_per_people"] == silver.mortality_detail(spark, small_dir).count()
    assert first["egresos_dgis_per_people"] == silver.discharge_detail(spark, small_dir).count()
    assert first["poblacion_conapo"] == 18 * first["poblacion_conapo_total_population"]
    second = {r["TABLA"]: r["FILAS"] for r in silver.silver_layer_build(spark, small_dir).collect()}
    assert second == first


def test_summaries_add_up_to_details(spark, small_dir):
    detail = silver.discharge_detail(spark, small_dir)
    summary = silver.discharge_summary(spark, small_dir)
    assert summary.agg({"TOTAL_EGRESOS": "sum"}).first()[0] == detail.count()
    deaths = silver.mortality_detail(spark, small_dir)
    in_range = deaths.where("ANIO_OCUR BETWEEN 2015 AND 2024").count()
    assert silver.mortality_summary(spark, small_dir).agg({"TOTAL_MUERTES": "sum"}).first()[0] == in_range


def test_detail_written_in_order(spark, small_dir):
    rows = silver.discharge_detail(spark, small_dir).select("ANIO", "NOMBRE_ENTIDAD", "MES_EGRESO").collect()
    keys = [(r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or "") for r in rows]
    assert keys == sorted(keys)
