"""Jobs over hospital stays: episodes, readmissions and the daily census."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corazon.jobs._inputs import Inputs
from corazon.operators import overwrite_table
from corazon.plans import diagnosis_sequences as sequences
from corazon.plans import hospital_networks, readmission_risk, stays
from corazon.sources.tables import PATIENT_STAYS


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of care per patient, transfers and overlapping stays joined."""
    return stays.care_episodes(Inputs(spark, data_dir, "care_episodes").table(PATIENT_STAYS))


def heart_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of heart-disease episodes followed by another within 30 days, by state and year."""
    inputs = Inputs(spark, data_dir, "heart_readmission_rates")
    episodes = overwrite_table(stays.care_episodes(inputs.table(PATIENT_STAYS)), inputs.output("episodios_atencion"))
    return stays.heart_readmission_rates(episodes)


def readmission_free_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long heart-disease patients stay out of hospital after going home, by state."""
    inputs = Inputs(spark, data_dir, "readmission_free_curve")
    return stays.readmission_free_curve(overwrite_table(stays.care_episodes(inputs.table(PATIENT_STAYS)), inputs.output("episodios_atencion")))


def hospital_infection_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients who lay in a hospital at the same time as someone with an infectious disease."""
    return hospital_networks.infection_contacts(Inputs(spark, data_dir, "hospital_infection_contacts").table(PATIENT_STAYS))


def hospital_referral_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals by their place in the network of heart-disease transfers."""
    inputs = Inputs(spark, data_dir, "hospital_referral_ranking")
    transfers = overwrite_table(hospital_networks.heart_transfers(inputs.table(PATIENT_STAYS)), inputs.output("traslados"))
    return hospital_networks.referral_ranking(transfers)


def diagnosis_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses that at least one patient in a thousand has one after the other."""
    return sequences.diagnosis_sequences(Inputs(spark, data_dir, "diagnosis_sequences").table(PATIENT_STAYS))


def readmission_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the episodes that ended before 2024, save the model and score the later ones with it."""
    inputs = Inputs(spark, data_dir, "readmission_risk_scores")
    episodes = readmission_risk.episodes_with_history(inputs.table(PATIENT_STAYS))
    cases = stays.readmission_cases(overwrite_table(episodes, inputs.output("episodios_con_historia")))
    later = F.col("FIN") >= F.lit(readmission_risk.SCORED_FROM).cast("date")
    path = inputs.output("modelo_reingreso")
    readmission_risk.fit_readmission_model(cases.where(~later)).write().overwrite().save(path)
    return readmission_risk.readmission_risks(PipelineModel.load(path), cases.where(later))


def discharge_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays soon after an earlier stay with the same record id, as a signal for repeated records."""
    return stays.discharge_readmissions(Inputs(spark, data_dir, "discharge_readmissions").discharges)


def hospital_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease patients admitted, discharged and in hospital per state and day."""
    return stays.hospital_daily_census(Inputs(spark, data_dir, "hospital_daily_census").discharges)
