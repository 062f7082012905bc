"""Report and indicator jobs built on the raw tables and the silver plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corazon.jobs._inputs import Inputs
from corazon.jobs.silver import (
    age_rates_frame,
    current_discharges,
    death_detail_frame,
    death_summary_frame,
    discharge_detail_frame,
)
from corazon.operators import overwrite_table
from corazon.plans import (
    death_reports,
    disclosure_control,
    discharge_reports,
    discharges,
    indicators,
    life_tables,
    mortality,
    population,
    population_reports,
    quality,
)
from corazon.sources.catalogs import catalog_entries
from corazon.sources.tables import CODES, ICD10, POPULATION_BY_YEAR_OF_AGE, STATES


def _inputs(spark: SparkSession, data_dir: str, job: str) -> Inputs:
    return Inputs(spark, data_dir, job)


# Field-level cleaning views -------------------------------------------------------------------

def discharge_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission and discharge dates of every landed discharge row, whatever the file layout."""
    return discharge_reports.discharge_date_parse(_inputs(spark, data_dir, "discharge_date_parse").discharges)


def discharge_int_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric discharge fields cast to integers, malformed text as NULL."""
    return discharge_reports.discharge_int_cast(_inputs(spark, data_dir, "discharge_int_cast").discharges)


def discharge_age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every discharge's age in whole years and its band."""
    return discharge_reports.discharge_age_years(_inputs(spark, data_dir, "discharge_age_years").discharges)


def death_age_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed death ages decoded into years and bands."""
    return death_reports.death_age_decode(_inputs(spark, data_dir, "death_age_decode").deaths)


def death_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of death and birth built from their parts."""
    return death_reports.death_date_build(_inputs(spark, data_dir, "death_date_build").deaths)


def population_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide population row as eighteen band rows."""
    return population.population_unpivot(_inputs(spark, data_dir, "population_unpivot").population)


# Discharge reports ----------------------------------------------------------------------------

def top_causes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent heart-disease diagnoses per state and year, ties kept."""
    return discharge_reports.top_causes_by_state(discharge_detail_frame(_inputs(spark, data_dir, "top_causes_by_state")))


def monthly_discharge_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly heart-disease discharges with a running total within each year."""
    return discharge_reports.monthly_discharge_trend(
        discharge_detail_frame(_inputs(spark, data_dir, "monthly_discharge_trend"))
    )


def discharge_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of heart-disease discharges against the previous calendar year, per state."""
    return discharge_reports.discharge_year_over_year(
        discharge_detail_frame(_inputs(spark, data_dir, "discharge_year_over_year"))
    )


def discharge_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges whose admission, discharge and stay length contradict each other."""
    return discharge_reports.discharge_date_conflicts(
        discharge_detail_frame(_inputs(spark, data_dir, "discharge_date_conflicts"))
    )


def length_of_stay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-of-stay statistics per state and year."""
    return discharge_reports.length_of_stay_stats(
        discharge_detail_frame(_inputs(spark, data_dir, "length_of_stay_stats"))
    )


def in_hospital_death_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of heart-disease stays that ended in death, per state and year."""
    return discharge_reports.in_hospital_death_share(
        discharge_detail_frame(_inputs(spark, data_dir, "in_hospital_death_share"))
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay length per state."""
    return discharge_reports.approx_stay_quantiles(
        discharge_detail_frame(_inputs(spark, data_dir, "approx_stay_quantiles"))
    )


def approx_distinct_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct diagnosis codes per raw state value over current discharges."""
    return discharge_reports.approx_distinct_causes(current_discharges(_inputs(spark, data_dir, "approx_distinct_causes")))


def heavy_hitter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes holding at least one percent of current discharges."""
    return discharge_reports.heavy_hitter_causes(current_discharges(_inputs(spark, data_dir, "heavy_hitter_causes")))


def stratified_discharge_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded one-percent Bernoulli sample of the heart-disease discharge detail."""
    return discharge_reports.stratified_discharge_sample(
        discharge_detail_frame(_inputs(spark, data_dir, "stratified_discharge_sample"))
    )


# Death reports --------------------------------------------------------------------------------

def death_registration_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of years between death and registration per registration year."""
    return death_reports.death_registration_lag(_inputs(spark, data_dir, "death_registration_lag").deaths)


def median_age_at_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and mean age at heart-disease death per state and year."""
    return death_reports.median_age_at_death(death_detail_frame(_inputs(spark, data_dir, "median_age_at_death")))


def approx_median_age_at_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median age at heart-disease death per state and year."""
    return death_reports.approx_median_age_at_death(
        death_detail_frame(_inputs(spark, data_dir, "approx_median_age_at_death"))
    )


def cause_rollup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease deaths by state and category with subtotals and a grand total."""
    return death_reports.cause_rollup_state(death_detail_frame(_inputs(spark, data_dir, "cause_rollup_state")))


def cause_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease deaths per category with one column per year 2015-2024."""
    return death_reports.cause_year_pivot(death_detail_frame(_inputs(spark, data_dir, "cause_year_pivot")))


def death_count_by_registration_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each death year's count as later registration years arrive."""
    return death_reports.death_count_by_registration_vintage(
        _inputs(spark, data_dir, "death_count_by_registration_vintage").deaths
    )


def death_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease deaths rejected by the detail, with the first broken rule; written beside it."""
    inputs = _inputs(spark, data_dir, "death_quarantine")
    return overwrite_table(death_reports.death_quarantine(inputs.deaths), inputs.output("mortalidad_inegi_cuarentena"))


# Population reports ---------------------------------------------------------------------------

def population_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population rows with missing bands or a total that disagrees with the bands."""
    return population_reports.population_consistency_check(
        _inputs(spark, data_dir, "population_consistency_check").population
    )


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth of each state's population, both sexes together."""
    inputs = _inputs(spark, data_dir, "population_growth")
    return population_reports.population_growth(population.population_total(inputs.population, inputs.catalogs))


def age_sex_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men and women per year and age band over all states."""
    inputs = _inputs(spark, data_dir, "age_sex_pyramid")
    return population_reports.age_sex_pyramid(population.population_by_age(inputs.population, inputs.catalogs))


# Indicators -----------------------------------------------------------------------------------

def heart_mortality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease deaths per 100,000 by state, year and sex."""
    inputs = _inputs(spark, data_dir, "heart_mortality_rates")
    totals = population.population_total(inputs.population, inputs.catalogs)
    return indicators.heart_mortality_rates(death_summary_frame(inputs), totals)


def age_specific_mortality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease deaths per 100,000 by state, year, sex and band, zero-death strata included."""
    return age_rates_frame(_inputs(spark, data_dir, "age_specific_mortality_rates"))


def death_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's change in heart-disease deaths, split into growth, ageing and risk."""
    return indicators.death_change_drivers(age_rates_frame(_inputs(spark, data_dir, "death_change_drivers")))


def publishable_death_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly tables of heart-disease deaths by state and diagnosis, with small numbers kept secret."""
    return disclosure_control.publishable_death_tables(_inputs(spark, data_dir, "publishable_death_tables").deaths)


def age_standardized_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directly age-standardised heart-disease death rates by state, year and sex."""
    return indicators.age_standardized_mortality(age_rates_frame(_inputs(spark, data_dir, "age_standardized_mortality")))


def discharge_rates_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease discharges per 100,000 by state and year."""
    inputs = _inputs(spark, data_dir, "discharge_rates_by_state")
    summary = discharges.discharge_summary(discharge_detail_frame(inputs))
    totals = population.population_total(inputs.population, inputs.catalogs)
    return indicators.discharge_rates_by_state(summary, totals)


def deaths_vs_discharges_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease deaths against discharges per diagnosis category and year."""
    inputs = _inputs(spark, data_dir, "deaths_vs_discharges_by_cause")
    return indicators.deaths_vs_discharges_by_cause(death_detail_frame(inputs), discharge_detail_frame(inputs))


def hospital_vs_registered_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-hospital heart-disease deaths against registered ones, per state and year."""
    inputs = _inputs(spark, data_dir, "hospital_vs_registered_deaths")
    return indicators.hospital_vs_registered_deaths(discharge_detail_frame(inputs), death_detail_frame(inputs))


def excess_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease deaths of 2020-2024 against the 2015-2019 mean, per state and sex."""
    return indicators.excess_mortality(death_summary_frame(_inputs(spark, data_dir, "excess_mortality")))


def life_expectancy_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life expectancy at birth by year and sex, and the gain if nobody died of heart disease."""
    inputs = _inputs(spark, data_dir, "life_expectancy_gain")
    return life_tables.life_expectancy_gain(inputs.deaths, inputs.table(POPULATION_BY_YEAR_OF_AGE))


def municipal_mortality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease deaths per municipality against the number its age and sex structure predicts."""
    inputs = _inputs(spark, data_dir, "municipal_mortality_ratio")
    return life_tables.municipal_mortality_ratio(inputs.deaths, inputs.population)


def heart_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deaths and current discharges coded as heart disease, per year."""
    inputs = _inputs(spark, data_dir, "heart_code_share")
    return indicators.heart_code_share(inputs.deaths, current_discharges(inputs))


# Quality reports ------------------------------------------------------------------------------

def sex_label_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw sex value maps to the harmonised labels, with row counts."""
    inputs = _inputs(spark, data_dir, "sex_label_recode")
    return quality.sex_label_recode(inputs.deaths, inputs.discharges, inputs.catalogs)


def catalog_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog keys listed more than once."""
    inputs = _inputs(spark, data_dir, "catalog_key_duplicates")
    return quality.catalog_key_duplicates(catalog_entries(inputs.table(STATES), inputs.table(ICD10), inputs.table(CODES)))


def unmatched_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes entering the lookups that match no catalog entry, per subject and column."""
    inputs = _inputs(spark, data_dir, "unmatched_codes_report")
    return quality.unmatched_codes_report(
        mortality.death_records(inputs.deaths),
        discharges.discharge_records(current_discharges(inputs)),
        inputs.catalogs,
    )


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed discharge rows that occur more than once, with how often."""
    return quality.duplicate_record_report(_inputs(spark, data_dir, "duplicate_record_report").discharges)


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per landed discharge source and snapshot."""
    return quality.source_quality_report(_inputs(spark, data_dir, "source_quality_report").discharges)


def late_discharge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current discharges whose year differs from their file's year, per source and offset."""
    return quality.late_discharge_report(current_discharges(_inputs(spark, data_dir, "late_discharge_report")))


def discharge_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease discharges rejected by the detail, with the first broken rule; written beside it."""
    inputs = _inputs(spark, data_dir, "discharge_quarantine")
    frame = quality.discharge_quarantine(current_discharges(inputs))
    return overwrite_table(frame, inputs.output("egresos_dgis_cuarentena"))


def death_record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death records with unknown dates, age or sex, per registration year and state."""
    return quality.death_record_completeness(_inputs(spark, data_dir, "death_record_completeness").deaths)


def discharge_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-downloaded source, the records the newest snapshot added, dropped or changed, by field."""
    return quality.discharge_snapshot_changes(_inputs(spark, data_dir, "discharge_snapshot_changes").discharges)
