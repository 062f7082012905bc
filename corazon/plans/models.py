"""Statistical models over the silver tables: population raking, a Poisson death-rate model, an
in-hospital death classifier, a yearly death forecast and clusters of state rate profiles.

Inputs are aggregated in Spark first (one row per stratum), so the models see bounded tables whose
size follows the number of states, years, sexes and bands, not the number of records. Fitting uses
Spark ML where it offers the model; raking runs per year inside ``applyInPandas`` on that year's
state-by-band table (at most a few dozen states by eighteen bands).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.functions import AGE_BAND_LABELS, code_category
from corazon.plans.discharge_reports import DEATH_REASON_LABEL
from corazon.plans.population_reports import SEXES, STATE_RANGE, both_sexes_in_states

RAKING_YEAR = 2020
RAKING_TOLERANCE = 1e-9
RAKING_MAX_ITERATIONS = 10_000
FIT_MAX_ITERATIONS = 100


def require_convergence(iterations: int, model: str) -> None:
    """Raise if a fit stopped at its iteration limit, as its figures would be arbitrary."""
    if iterations >= FIT_MAX_ITERATIONS:
        raise ArithmeticError(f"the {model} did not converge in {FIT_MAX_ITERATIONS} iterations")


# Raking ---------------------------------------------------------------------------------------

def _ipf(cells: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Iterative proportional fitting of ``cells`` to row and column targets."""
    fitted = cells.astype(float).copy()
    for _ in range(RAKING_MAX_ITERATIONS):
        row_sums = fitted.sum(axis=1)
        fitted *= np.divide(rows, row_sums, out=np.zeros_like(rows), where=row_sums > 0)[:, None]
        col_sums = fitted.sum(axis=0)
        fitted *= np.divide(cols, col_sums, out=np.zeros_like(cols), where=col_sums > 0)[None, :]
        row_gap = np.abs(fitted.sum(axis=1) - rows) / np.maximum(np.abs(rows), 1.0)
        col_gap = np.abs(fitted.sum(axis=0) - cols) / np.maximum(np.abs(cols), 1.0)
        if max(row_gap.max(initial=0.0), col_gap.max(initial=0.0)) <= RAKING_TOLERANCE:
            return fitted
    raise ArithmeticError(f"raking did not reach its targets in {RAKING_MAX_ITERATIONS} passes; they may contradict each other")


def _rake_year(frame: pd.DataFrame) -> pd.DataFrame:
    states = sorted(frame["CLAVE_ENT"].unique())
    bands = [b for b in AGE_BAND_LABELS if b in set(frame["RANGO_EDAD"])]
    grid = frame.pivot_table(index="CLAVE_ENT", columns="RANGO_EDAD", values="ORIGINAL", aggfunc="sum", fill_value=0)
    grid = grid.reindex(index=states, columns=bands, fill_value=0)
    targets = frame.groupby("CLAVE_ENT")["OBJETIVO"].first().reindex(states).fillna(0).to_numpy(float)
    cells = grid.to_numpy(float)
    cols = cells.sum(axis=0) * (targets.sum() / cells.sum()) if cells.sum() > 0 else np.zeros(len(bands))
    fitted = _ipf(cells, targets, cols)
    out = grid.stack().rename("ORIGINAL").reset_index()
    out["AJUSTADO"] = fitted.reshape(-1)
    out["ANO"] = frame["ANO"].iloc[0]
    return out[["ANO", "CLAVE_ENT", "RANGO_EDAD", "ORIGINAL", "AJUSTADO"]]


def population_raking(by_age: DataFrame, totals: DataFrame, year: int | None = RAKING_YEAR) -> DataFrame:
    """State-by-band population adjusted to state totals and national band shares at once.

    Cells are the band populations of both sexes (NULL as 0); states whose cells are all 0 are left
    out. Each year is raked independently in its own task.
    """
    cells = both_sexes_in_states(by_age).groupBy("ANO", "CLAVE_ENT", "RANGO_EDAD").agg(
        F.coalesce(F.sum("POBLACION_TOTAL"), F.lit(0)).alias("ORIGINAL")
    )
    if year is not None:
        cells = cells.where(F.col("ANO") == year)
    kept_states = cells.groupBy("ANO", "CLAVE_ENT").agg(F.sum("ORIGINAL").alias("__s")).where(F.col("__s") > 0)
    targets = both_sexes_in_states(totals).groupBy("ANO", "CLAVE_ENT").agg(F.sum("POB_TOTAL").alias("OBJETIVO"))
    prepared = cells.join(kept_states.select("ANO", "CLAVE_ENT"), ["ANO", "CLAVE_ENT"], "left_semi").join(
        targets, ["ANO", "CLAVE_ENT"], "left"
    ).checkpoint()
    raked = prepared.groupBy("ANO").applyInPandas(
        _rake_year, "ANO int, CLAVE_ENT int, RANGO_EDAD string, ORIGINAL bigint, AJUSTADO double"
    )
    return raked.drop("ANO") if year is not None else raked


# Poisson model --------------------------------------------------------------------------------

def _levels(frame: DataFrame, column: str) -> list:
    return [r[0] for r in frame.select(column).distinct().collect()]  # a few dozen levels at most


def mortality_poisson_model(age_rates: DataFrame) -> DataFrame:
    """Maximum-likelihood Poisson regression of deaths on band, sex and state, population as exposure.

    Levels without any death are dropped with their rows; reference levels are the lowest band
    in age order, 'HOMBRES' when present and the lowest state code.
    """
    rows = age_rates.where(F.col("POBLACION") > 0).checkpoint()
    for column in ("RANGO_EDAD", "SEXO", "CLAVE_ENT"):
        alive = rows.groupBy(column).agg(F.sum("MUERTES").alias("__d")).where(F.col("__d") > 0).select(column)
        rows = rows.join(alive, column, "left_semi")
    bands = [b for b in AGE_BAND_LABELS if b in set(_levels(rows, "RANGO_EDAD"))]
    sexes = sorted(_levels(rows, "SEXO"), key=lambda s: (s != SEXES[0], s))
    states = sorted(_levels(rows, "CLAVE_ENT"))
    terms = (
        [(f"RANGO_EDAD={b}", F.col("RANGO_EDAD") == b) for b in bands[1:]]
        + [(f"SEXO={s}", F.col("SEXO") == s) for s in sexes[1:]]
        + [(f"CLAVE_ENT={s}", F.col("CLAVE_ENT") == s) for s in states[1:]]
    )
    design = rows.select(
        F.col("MUERTES").cast("double").alias("label"),
        F.log(F.col("POBLACION").cast("double")).alias("exposure"),
        *[cond.cast("double").alias(f"x{i}") for i, (_, cond) in enumerate(terms)],
    )
    # Iterative fitting scans its input once per iteration: materialise the (small) design first.
    design = design.checkpoint()
    assembled = VectorAssembler(inputCols=[f"x{i}" for i in range(len(terms))], outputCol="features").transform(design)
    glm = GeneralizedLinearRegression(
        family="poisson", link="log", offsetCol="exposure", fitIntercept=True, maxIter=FIT_MAX_ITERATIONS, tol=1e-10, regParam=0.0
    )
    model = glm.fit(assembled)
    require_convergence(model.summary.numIterations, "Poisson model")
    errors = model.summary.coefficientStandardErrors  # coefficients first, intercept last
    out = [("INTERCEPTO", float(model.intercept), float(errors[-1]))]
    out += [(name, float(model.coefficients[i]), float(errors[i])) for i, (name, _) in enumerate(terms)]
    return rows.sparkSession.createDataFrame(out, "TERMINO string, COEFICIENTE double, ERROR_ESTANDAR double")


# In-hospital death classifier -----------------------------------------------------------------

def outcome_features(detail: DataFrame) -> DataFrame:
    """Model inputs per stay: age, stay length, sex, state, diagnosis category and the outcome."""
    return detail.select(
        F.col("EDAD").cast("double").alias("EDAD"),
        F.coalesce(F.col("DIAS_ESTA"), F.lit(0)).cast("double").alias("DIAS"),
        F.col("DIAS_ESTA").isNull().cast("double").alias("SIN_DIAS"),
        F.col("SEXO"),
        F.col("ENTIDAD").cast("string").alias("ENTIDAD"),
        code_category("AFECPRIN").alias("CATEGORIA"),
        (F.coalesce(F.col("MOTIVO_EGRESO") == DEATH_REASON_LABEL, F.lit(False))).cast("double").alias("label"),
        F.xxhash64("ID", "EGRESO", "INGRE", "AFECPRIN", "ENTIDAD").alias("__h"),
    )


def outcome_pipeline() -> Pipeline:
    categorical = ["SEXO", "ENTIDAD", "CATEGORIA"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                            handleInvalid="keep")
    numeric = VectorAssembler(inputCols=["EDAD", "DIAS", "SIN_DIAS"], outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_s")
    features = VectorAssembler(inputCols=["numeric_s", *[f"{c}_v" for c in categorical]], outputCol="features")
    model = LogisticRegression(maxIter=FIT_MAX_ITERATIONS, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, numeric, scaler, features, model])


def discharge_outcome_classifier(detail: DataFrame, model_path: str, test_share: int = 5) -> DataFrame:
    """Train a logistic model of in-hospital death, save it at ``model_path`` and report held-out quality.

    The saved ``PipelineModel`` predicts from the columns of ``outcome_features``.

    Rows split deterministically by a row hash: one in ``test_share`` is held out. The result lists
    the held-out AUC, accuracy, the accuracy of always predicting the majority class, and sizes.
    """
    # Fitting the indexers, the scaler and the model each scan the features: materialise them once.
    data = outcome_features(detail).checkpoint()
    held_out = F.pmod(F.col("__h"), F.lit(test_share)) == 0
    train, test = data.where(~held_out), data.where(held_out)
    fitted = outcome_pipeline().fit(train)
    require_convergence(fitted.stages[-1].summary.totalIterations, "outcome classifier")
    fitted.write().overwrite().save(model_path)
    scored = fitted.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("rate"),
    ).first()
    n_train = train.count()
    base = max(stats["rate"] or 0.0, 1 - (stats["rate"] or 0.0))
    metrics = [
        ("AUC_PRUEBA", float(auc)),
        ("EXACTITUD_PRUEBA", float(stats["acc"] or 0.0)),
        ("EXACTITUD_CLASE_MAYORITARIA", float(base)),
        ("TASA_DEFUNCION_PRUEBA", float(stats["rate"] or 0.0)),
        ("FILAS_ENTRENAMIENTO", float(n_train)),
        ("FILAS_PRUEBA", float(stats["n"])),
    ]
    return detail.sparkSession.createDataFrame(metrics, "METRICA string, VALOR double")


# Forecast ---------------------------------------------------------------------------------------

def death_count_forecast(summary: DataFrame, years: Iterable[int] = range(2015, 2025)) -> DataFrame:
    """Next year's heart-disease deaths per state and sex from a least-squares linear trend.

    Each series is the yearly death count (0 for a year without deaths); the trend's closed form
    needs only five sums per series, so it is one aggregation with no data leaving Spark.
    """
    years = list(years)
    target = years[-1] + 1
    yearly = both_sexes_in_states(summary, "ENT_RESID").where(F.col("ANIO_OCUR").between(years[0], years[-1]))
    yearly = yearly.groupBy("ENT_RESID", "SEXO", "ANIO_OCUR").agg(F.sum("TOTAL_MUERTES").alias("y"))
    series = yearly.groupBy("ENT_RESID", "SEXO")
    n = float(len(years))
    sx, sxx = float(sum(years)), float(sum(y * y for y in years))
    fitted = series.agg(
        F.sum("y").cast("double").alias("sy"),
        F.sum(F.col("y") * F.col("ANIO_OCUR")).cast("double").alias("sxy"),
        F.max(F.when(F.col("ANIO_OCUR") == years[-1], F.col("y"))).alias("ULTIMO"),
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    prediction = F.greatest(intercept + slope * F.lit(target), F.lit(0.0))
    return fitted.select(
        "ENT_RESID", "SEXO", F.lit(target).alias("ANIO_OCUR"),
        F.coalesce(F.col("ULTIMO"), F.lit(0)).cast("bigint").alias("ULTIMO_OBSERVADO"),
        slope.alias("TENDENCIA_ANUAL"), prediction.alias("PRONOSTICO"),
    )


# Clusters of state profiles -------------------------------------------------------------------

def state_rate_profiles(age_rates: DataFrame) -> DataFrame:
    """Per state, the death rate per 100,000 of each band over all years and both sexes."""
    per_band = age_rates.groupBy("CLAVE_ENT", "RANGO_EDAD").agg(
        F.sum("MUERTES").alias("d"), F.sum("POBLACION").alias("p")
    )
    rate = F.when(F.col("p") > 0, F.col("d") * F.lit(100_000.0) / F.col("p")).otherwise(F.lit(0.0))
    wide = per_band.groupBy("CLAVE_ENT").pivot("RANGO_EDAD", list(AGE_BAND_LABELS)).agg(F.first(rate))
    return wide.select("CLAVE_ENT", *[F.coalesce(F.col(f"`{b}`"), F.lit(0.0)).alias(b) for b in AGE_BAND_LABELS])


def state_profile_clusters(age_rates: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of states by their standardised age-specific rate profiles."""
    profiles = state_rate_profiles(age_rates).where(F.col("CLAVE_ENT").between(*STATE_RANGE)).checkpoint()
    assembled = VectorAssembler(inputCols=list(AGE_BAND_LABELS), outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    states = scaled.count()
    if states < 2:
        # K-means needs two clusters at least; a single state (or none) forms one group.
        return profiles.select("CLAVE_ENT", F.lit(0).alias("CLUSTER"), *AGE_BAND_LABELS)
    model = KMeans(k=min(k, states), seed=seed, maxIter=FIT_MAX_ITERATIONS).fit(scaled)
    require_convergence(model.summary.numIter, "clustering of states")
    clustered = model.transform(scaled)
    return clustered.select("CLAVE_ENT", F.col("prediction").cast("int").alias("CLUSTER"), *AGE_BAND_LABELS)
