"""Model jobs: raking, the Poisson death-rate model, the outcome classifier, the forecast and the
state clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corazon.jobs._inputs import Inputs
from corazon.jobs.silver import age_rates_frame, death_summary_frame, discharge_detail_frame
from corazon.plans import models, population


def population_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 state-by-band population raked to state totals and national band shares."""
    inputs = Inputs(spark, data_dir, "population_raking")
    by_age = population.population_by_age(inputs.population, inputs.catalogs)
    totals = population.population_total(inputs.population, inputs.catalogs)
    return models.population_raking(by_age, totals)


def mortality_poisson_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson regression of heart-disease deaths on band, sex and state with population exposure."""
    return models.mortality_poisson_model(age_rates_frame(Inputs(spark, data_dir, "mortality_poisson_model")))


def discharge_outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of in-hospital death, saved, with held-out quality figures."""
    inputs = Inputs(spark, data_dir, "discharge_outcome_classifier")
    return models.discharge_outcome_classifier(discharge_detail_frame(inputs), inputs.output("modelo_defuncion"))


def death_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-trend forecast of next year's heart-disease deaths per state and sex."""
    return models.death_count_forecast(death_summary_frame(Inputs(spark, data_dir, "death_count_forecast")))


def state_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """States grouped by their age-specific heart-disease death-rate profiles."""
    return models.state_profile_clusters(age_rates_frame(Inputs(spark, data_dir, "state_profile_clusters")))
