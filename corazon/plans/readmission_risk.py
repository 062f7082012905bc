"""A model of the risk that a heart-disease patient is back in hospital within 30 days.

It sees only what is known on the day of discharge: the episode that ends and the patient's earlier ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corazon.plans.models import FIT_MAX_ITERATIONS, require_convergence
from corazon.plans.stays import care_episodes

SCORED_FROM = "2024-01-01"
LONG_STAY_DAYS = 7
RECENT_DAYS = (30, 90, 365)
REASONS = 10  # discharge reasons 1 to 9; 0 stands for any other or none
NUMERIC = ("age", "age_squared", "age_unknown", "earlier", "earlier_heart", "returns", "days", "long_stay",
           "stays", *[f"within_{d}" for d in RECENT_DAYS])


def episodes_with_history(stays: DataFrame) -> DataFrame:
    """Episodes of care with the model's inputs, none of which is NULL."""
    episodes = care_episodes(
        stays,
        age_years=F.max("EDAD"),
        last_reason=F.max(F.struct("ALTA", "MOTEGRE"))["MOTEGRE"],
    )
    order = Window.partitionBy("PACIENTE").orderBy("INICIO")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.datediff("INICIO", F.lag("FIN").over(order))
    episodes = episodes.withColumn("gap", gap)
    age = F.coalesce(F.col("age_years") / 100, F.lit(0.0))
    inputs = {
        "age": age,
        "age_squared": age * age,
        "age_unknown": F.col("age_years").isNull(),
        "earlier": F.log1p(F.count(F.lit(1)).over(before)),
        "earlier_heart": F.log1p(F.count_if("CORAZON").over(before)),
        # An earlier return ends before this episode begins, so it is known by now.
        "returns": F.log1p(F.count_if(F.col("gap") <= RECENT_DAYS[0]).over(order)),
        "days": F.log1p("DIAS"),
        "long_stay": F.col("DIAS") > LONG_STAY_DAYS,
        "stays": F.log1p("ESTANCIAS"),
        **{f"within_{d}": F.coalesce(F.col("gap") <= d, F.lit(False)) for d in RECENT_DAYS},
    }
    reason = F.when(F.col("last_reason").between(1, REASONS - 1), F.col("last_reason")).otherwise(0)
    return episodes.withColumns({name: value.cast("double") for name, value in inputs.items()}).withColumn("reason", reason)


def fit_readmission_model(cases: DataFrame) -> PipelineModel:
    """Logistic regression of ``REINGRESO`` on the inputs of ``episodes_with_history``."""
    rows = cases.withColumn("label", F.col("REINGRESO").cast("double")).checkpoint()
    if rows.isEmpty():
        raise ValueError("there are no earlier episodes to learn readmissions from")
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["reason"], outputCols=["reason_flags"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "reason_flags"], outputCol="features"),
        LogisticRegression(maxIter=FIT_MAX_ITERATIONS, regParam=0.001),
    ])
    model = pipeline.fit(rows)
    require_convergence(model.stages[-1].summary.totalIterations, "readmission model")
    return model


def readmission_risks(model: PipelineModel, cases: DataFrame) -> DataFrame:
    risk = vector_to_array("probability")[1]
    return model.transform(cases).select("PACIENTE", "FIN", "REINGRESO", risk.alias("RIESGO"))
