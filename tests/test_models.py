"""Models against independent computations: raking margins, Poisson MLE by Newton's method,
least-squares trends, and a classifier that does at least as well as the majority class."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from corazon.functions import AGE_BAND_LABELS
from corazon.jobs import models, reports, silver
from corazon.plans import models as model_plans
from corazon.plans.discharge_reports import DEATH_REASON_LABEL


def test_raking_meets_both_margins(spark, medium_dir):
    raked = models.population_raking(spark, medium_dir).collect()
    assert raked
    totals = defaultdict(float)
    for r in silver.population_total(spark, medium_dir).where("ANO = 2020 AND CLAVE_ENT BETWEEN 1 AND 32").collect():
        if r["SEXO"] in ("HOMBRES", "MUJERES") and r["POB_TOTAL"] is not None:
            totals[r["CLAVE_ENT"]] += r["POB_TOTAL"]
    rows, cols, original = defaultdict(float), defaultdict(float), defaultdict(float)
    for r in raked:
        rows[r["CLAVE_ENT"]] += r["AJUSTADO"]
        cols[r["RANGO_EDAD"]] += r["AJUSTADO"]
        original[r["RANGO_EDAD"]] += r["ORIGINAL"]
    for state, value in rows.items():
        assert abs(value - totals[state]) <= 1e-6 * max(1.0, totals[state])
    scale = sum(totals[s] for s in rows) / sum(original.values())
    for band, value in cols.items():
        assert abs(value - original[band] * scale) <= 1e-6 * max(1.0, value)


def _newton_poisson(X, y, offset, iterations=100):
    beta = np.zeros(X.shape[1])
    beta[0] = np.log(y.sum() / np.exp(offset).sum())
    for _ in range(iterations):
        mu = np.exp(X @ beta + offset)
        info = X.T @ (X * mu[:, None])
        step = np.linalg.solve(info, X.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    mu = np.exp(X @ beta + offset)
    return beta, np.sqrt(np.diag(np.linalg.inv(X.T @ (X * mu[:, None]))))


def test_poisson_model_matches_newton(spark, medium_dir):
    rates = reports.age_specific_mortality_rates(spark, medium_dir).where("POBLACION > 0").collect()
    deaths = defaultdict(dict)
    for col in ("RANGO_EDAD", "SEXO", "CLAVE_ENT"):
        for r in rates:
            deaths[col][r[col]] = deaths[col].get(r[col], 0) + r["MUERTES"]
    kept = [r for r in rates if all(deaths[c][r[c]] > 0 for c in ("RANGO_EDAD", "SEXO", "CLAVE_ENT"))]
    bands = [b for b in AGE_BAND_LABELS if any(r["RANGO_EDAD"] == b for r in kept)]
    sexes = sorted({r["SEXO"] for r in kept}, key=lambda s: (s != "HOMBRES", s))
    states = sorted({r["CLAVE_ENT"] for r in kept})
    names = ["INTERCEPTO"] + [f"RANGO_EDAD={b}" for b in bands[1:]] + [f"SEXO={s}" for s in sexes[1:]] + [
        f"CLAVE_ENT={s}" for s in states[1:]]
    X = np.array([[1.0] + [r["RANGO_EDAD"] == b for b in bands[1:]] + [r["SEXO"] == s for s in sexes[1:]]
                  + [r["CLAVE_ENT"] == s for s in states[1:]] for r in kept], dtype=float)
    y = np.array([r["MUERTES"] for r in kept], dtype=float)
    offset = np.log(np.array([r["POBLACION"] for r in kept], dtype=float))
    beta, se = _newton_poisson(X, y, offset)
    got = {r["TERMINO"]: (r["COEFICIENTE"], r["ERROR_ESTANDAR"]) for r in models.mortality_poisson_model(spark, medium_dir).collect()}
    assert set(got) == set(names)
    for name, b, s in zip(names, beta, se, strict=True):
        assert abs(got[name][0] - b) <= 1e-5 * max(1.0, abs(b)), name
        assert abs(got[name][1] - s) <= 1e-4 * max(1.0, s), name


def test_forecast_matches_polyfit(spark, medium_dir):
    summary = silver.mortality_summary(spark, medium_dir).collect()
    series = defaultdict(lambda: defaultdict(int))
    for r in summary:
        if 1 <= r["ENT_RESID"] <= 32 and r["SEXO"] in ("HOMBRES", "MUJERES"):
            series[(r["ENT_RESID"], r["SEXO"])][r["ANIO_OCUR"]] += r["TOTAL_MUERTES"]
    got = {(r["ENT_RESID"], r["SEXO"]): r for r in models.death_count_forecast(spark, medium_dir).collect()}
    assert set(got) == set(series)
    years = np.arange(2015, 2025)
    for key, counts in series.items():
        slope, intercept = np.polyfit(years, [counts.get(y, 0) for y in years], 1)
        assert abs(got[key]["TENDENCIA_ANUAL"] - slope) < 1e-6
        assert abs(got[key]["PRONOSTICO"] - max(intercept + slope * 2025, 0.0)) < 1e-6


def test_classifier_beats_or_matches_majority_class(spark, medium_dir):
    metrics = {r["METRICA"]: r["VALOR"] for r in models.discharge_outcome_classifier(spark, medium_dir).collect()}
    assert metrics["FILAS_PRUEBA"] > 0 and metrics["FILAS_ENTRENAMIENTO"] > 0
    assert 0.0 <= metrics["AUC_PRUEBA"] <= 1.0
    assert metrics["EXACTITUD_PRUEBA"] >= metrics["EXACTITUD_CLASE_MAYORITARIA"] - 0.01


def test_classifier_finds_a_planted_signal_and_can_be_loaded(spark, scratch):
    # Made-up stays: nine in ten patients over 60 die, one in ten of the others.
    chance = F.when(F.col("EDAD") > 60, 0.9).otherwise(0.1)
    stays = spark.range(4000).select(
        F.col("id").cast("int").alias("ID"), (F.col("id") % 100).cast("int").alias("EDAD"), F.lit(3).alias("DIAS_ESTA"),
        F.lit("HOMBRES").alias("SEXO"), (F.col("id") % 7 + 1).cast("int").alias("ENTIDAD"), F.lit("I219").alias("AFECPRIN"),
        F.lit("2020-01-01").cast("date").alias("INGRE"), F.lit("2020-01-04").cast("date").alias("EGRESO"),
    ).withColumn("MOTIVO_EGRESO", F.when(F.rand(5) < chance, DEATH_REASON_LABEL).otherwise("CURACION"))
    path = f"{scratch}/model"
    metrics = {r["METRICA"]: r["VALOR"] for r in model_plans.discharge_outcome_classifier(stays, path).collect()}
    assert metrics["AUC_PRUEBA"] > 0.8
    assert metrics["EXACTITUD_PRUEBA"] > metrics["EXACTITUD_CLASE_MAYORITARIA"]
    scored = PipelineModel.load(path).transform(model_plans.outcome_features(stays))
    assert scored.groupBy(F.col("EDAD") > 70).agg(F.avg("prediction").alias("p")).orderBy("p").first()["p"] < 0.5


def test_clusters_are_deterministic_and_cover_states(spark, medium_dir):
    first = sorted((r["CLAVE_ENT"], r["CLUSTER"]) for r in models.state_profile_clusters(spark, medium_dir).collect())
    second = sorted((r["CLAVE_ENT"], r["CLUSTER"]) for r in models.state_profile_clusters(spark, medium_dir).collect())
    assert first == second
    assert len({s for s, _ in first}) == len(first)
    assert all(0 <= c < 4 for _, c in first)


def test_ipf_fixed_point():
    cells = np.array([[1.0, 2.0], [3.0, 4.0]])
    fitted = model_plans._ipf(cells, np.array([5.0, 5.0]), np.array([4.0, 6.0]))
    assert np.allclose(fitted.sum(axis=1), [5, 5]) and np.allclose(fitted.sum(axis=0), [4, 6])


def test_raking_to_contradictory_targets_raises():
    with pytest.raises(ArithmeticError):
        model_plans._ipf(np.ones((2, 2)), np.array([10.0, 10.0]), np.array([5.0, 5.0]))


def test_a_fit_stopped_at_its_limit_raises():
    model_plans.require_convergence(12, "model")
    with pytest.raises(ArithmeticError):
        model_plans.require_convergence(model_plans.FIT_MAX_ITERATIONS, "model")
