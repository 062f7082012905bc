"""The six silver tables, one job per table, and the jobs that build all of them at once.

All jobs over one data folder publish to the same silver folder, where each table exists once.
"""

from __future__ import annotations

import logging
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corazon.jobs._inputs import FileInputs, Inputs
from corazon.operators import overwrite_table, union_by_name
from corazon.plans import discharges, indicators, mortality, population
from corazon.session import work_dir
from corazon.sources import archives, downloads
from corazon.sources.landed_files import DISCHARGE_FILE_MARK

# Published table names.
DEATH_DETAIL_TABLE = "mortalidad_inegi_per_people"
DEATH_SUMMARY_TABLE = "mortalidad_inegi"
POPULATION_TOTAL_TABLE = "poblacion_conapo_total_population"
POPULATION_BY_AGE_TABLE = "poblacion_conapo"
DISCHARGE_DETAIL_TABLE = "egresos_dgis_per_people"
DISCHARGE_SUMMARY_TABLE = "egresos_dgis"

# Folder of the published tables, shared by all jobs of this module.
SILVER = "silver"

# Names of the downloads of deaths and population.
DEATH_SOURCE, POPULATION_SOURCE = "defunciones", "poblacion"

# Where each table keeps state code, state name, year, sex, age band and total; None if it has none.
STRATA = ("ENTIDAD", "NOMBRE", "ANIO", "SEXO", "RANGO_EDAD")
STRATUM_COLUMNS = {
    DEATH_DETAIL_TABLE: ("ENT_RESID", "NOMBRE_ENTIDADES_RESIDENCIA", "ANIO_OCUR", "SEXO", None, None),
    DEATH_SUMMARY_TABLE: ("ENT_RESID", "NOMBRE_ENTIDADES_RESIDENCIA", "ANIO_OCUR", "SEXO", "RANGO_EDAD", "TOTAL_MUERTES"),
    POPULATION_TOTAL_TABLE: ("CLAVE_ENT", "NOMBRE_ENTIDADES", "ANO", "SEXO", None, "POB_TOTAL"),
    POPULATION_BY_AGE_TABLE: ("CLAVE_ENT", "NOMBRE_ENTIDADES", "ANO", "SEXO", "RANGO_EDAD", "POBLACION_TOTAL"),
    DISCHARGE_DETAIL_TABLE: ("ENTIDAD", "NOMBRE_ENTIDAD", "ANIO", "SEXO", "RANGO_EDAD", None),
    DISCHARGE_SUMMARY_TABLE: ("ID_ESTADO", "ESTADO", "ANIO_ANALISIS", "SEXO", "RANGO_EDAD", "TOTAL_EGRESOS"),
}


def current_discharges(inputs: Inputs) -> DataFrame:
    """Landed discharge rows of the newest snapshot of each source."""
    return inputs.current_discharges


def death_detail_frame(inputs: Inputs, age_rule: str = "corrected") -> DataFrame:
    return mortality.mortality_detail(inputs.deaths, inputs.catalogs, age_rule)


def discharge_detail_frame(inputs: Inputs) -> DataFrame:
    return discharges.discharge_detail(current_discharges(inputs), inputs.catalogs)


def death_summary_frame(inputs: Inputs) -> DataFrame:
    return mortality.mortality_summary(death_detail_frame(inputs))


def age_rates_frame(inputs: Inputs) -> DataFrame:
    """Age-specific heart-disease death rates, the input of the standardised rates and models."""
    by_age = population.population_by_age(inputs.population, inputs.catalogs)
    return indicators.age_specific_mortality_rates(death_summary_frame(inputs), by_age)


def write_death_tables(inputs: Inputs) -> dict[str, DataFrame]:
    detail = overwrite_table(death_detail_frame(inputs), inputs.output(DEATH_DETAIL_TABLE))
    summary = overwrite_table(mortality.mortality_summary(detail), inputs.output(DEATH_SUMMARY_TABLE))
    return {DEATH_DETAIL_TABLE: detail, DEATH_SUMMARY_TABLE: summary}


def write_population_tables(inputs: Inputs) -> dict[str, DataFrame]:
    totals = population.population_total(inputs.population, inputs.catalogs)
    total = overwrite_table(population.order_totals_for_write(totals), inputs.output(POPULATION_TOTAL_TABLE))
    by_age = overwrite_table(
        population.population_by_age(inputs.population, inputs.catalogs), inputs.output(POPULATION_BY_AGE_TABLE)
    )
    return {POPULATION_TOTAL_TABLE: total, POPULATION_BY_AGE_TABLE: by_age}


def write_discharge_tables(inputs: Inputs) -> dict[str, DataFrame]:
    ordered = discharges.order_detail_for_write(discharge_detail_frame(inputs))
    detail = overwrite_table(ordered, inputs.output(DISCHARGE_DETAIL_TABLE))
    # The summary is computed from the written detail table, not from the raw input again.
    summary = overwrite_table(discharges.discharge_summary(detail), inputs.output(DISCHARGE_SUMMARY_TABLE))
    return {DISCHARGE_DETAIL_TABLE: detail, DISCHARGE_SUMMARY_TABLE: summary}


def mortality_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled heart-disease deaths; writes ``mortalidad_inegi_per_people``."""
    inputs = Inputs(spark, data_dir, SILVER)
    return overwrite_table(death_detail_frame(inputs), inputs.output(DEATH_DETAIL_TABLE))


def mortality_detail_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The death detail under the original packed-age rule, to compare with earlier outputs."""
    return death_detail_frame(Inputs(spark, data_dir, "mortality_detail_reference"), age_rule="original")


def mortality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease deaths 2015-2024 by state, year, sex and band; writes ``mortalidad_inegi``."""
    inputs = Inputs(spark, data_dir, SILVER)
    return overwrite_table(death_summary_frame(inputs), inputs.output(DEATH_SUMMARY_TABLE))


def population_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per state, year and sex; writes ``poblacion_conapo_total_population`` in key order."""
    inputs = Inputs(spark, data_dir, SILVER)
    totals = population.population_total(inputs.population, inputs.catalogs)
    return overwrite_table(population.order_totals_for_write(totals), inputs.output(POPULATION_TOTAL_TABLE))


def population_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per state, year, sex and band; writes ``poblacion_conapo``."""
    inputs = Inputs(spark, data_dir, SILVER)
    frame = population.population_by_age(inputs.population, inputs.catalogs)
    return overwrite_table(frame, inputs.output(POPULATION_BY_AGE_TABLE))


def discharge_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed discharge rows of the newest snapshot of each source."""
    return current_discharges(Inputs(spark, data_dir, "discharge_latest_snapshot"))


def discharge_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled heart-disease discharges; writes ``egresos_dgis_per_people`` in year/state/month order."""
    inputs = Inputs(spark, data_dir, SILVER)
    ordered = discharges.order_detail_for_write(discharge_detail_frame(inputs))
    written = overwrite_table(ordered, inputs.output(DISCHARGE_DETAIL_TABLE))
    # Reading several files back does not keep their order by itself.
    return written.orderBy(*[F.col(c).asc_nulls_first() for c in discharges.DETAIL_ORDER])


def discharge_detail_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discharge detail over every landed snapshot, as the first builds produced it."""
    inputs = Inputs(spark, data_dir, "discharge_detail_all_snapshots")
    return discharges.discharge_detail(inputs.discharges, inputs.catalogs)


def discharge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-disease discharges by state, year, sex and band; writes ``egresos_dgis``."""
    inputs = Inputs(spark, data_dir, SILVER)
    return overwrite_table(discharges.discharge_summary(discharge_detail_frame(inputs)), inputs.output(DISCHARGE_SUMMARY_TABLE))


def write_silver_tables(inputs: Inputs | FileInputs) -> dict[str, DataFrame]:
    """Write all six tables, each replacing its earlier version. Any failing step raises."""
    return {**write_death_tables(inputs), **write_population_tables(inputs), **write_discharge_tables(inputs)}


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six silver tables and report each table's row count."""
    written = write_silver_tables(Inputs(spark, data_dir, SILVER))
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "TABLA string, FILAS bigint")


def silver_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and total of each silver table by state, year, sex and age band, to compare two builds."""

    def totals(name: str, table: DataFrame) -> DataFrame:
        *strata, total = STRATUM_COLUMNS[name]
        keys = [F.col(c).alias(k) if c else F.lit(None).cast("string").alias(k) for k, c in zip(STRATA, strata, strict=True)]
        value = F.col(total) if total else F.lit(None)
        rows = table.select(F.lit(name).alias("TABLA"), *keys, value.cast("bigint").alias("__total"))
        return rows.groupBy("TABLA", *STRATA).agg(F.count(F.lit(1)).alias("FILAS"), F.sum("__total").alias("TOTAL"))

    return union_by_name(totals(name, table) for name, table in tables.items())


def silver_from_files(files: FileInputs) -> DataFrame:
    """Build all six silver tables from landed text files and total what they hold."""
    return silver_totals(write_silver_tables(files))


def silver_from_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six silver tables from a folder of downloads and total what they hold.

    The folder holds archives and text files of discharges, deaths and population named
    ``<source>_<yyyyMMdd>``, and the catalogs as ``CAT_<name>``. Of each source the newest download with usable
    data counts. Archives without any are logged and written to ``descargas_sin_datos``.
    """
    output = work_dir(spark, data_dir, SILVER)
    unpacked = f"{output}/descargas/{uuid.uuid4().hex}"
    # Written once: reading the report again would unpack the archives again.
    report = overwrite_table(downloads.unpack_archives(spark, data_dir, unpacked), f"{output}/descargas_estado")
    unusable = overwrite_table(report.where(F.col("ESTADO") != archives.OK), f"{output}/descargas_sin_datos")
    for path, _member, state in unusable.toLocalIterator():
        logging.getLogger(__name__).warning("%s: %s", path, state)
    newest = downloads.newest_files(spark, [data_dir, unpacked])
    missing = [name for name in (DEATH_SOURCE, POPULATION_SOURCE) if name not in newest]
    if missing:
        raise FileNotFoundError(f"no usable download of {' and '.join(missing)} in {data_dir}")
    discharge_files = tuple(path for source, path in sorted(newest.items()) if DISCHARGE_FILE_MARK in source)
    totals = silver_from_files(FileInputs(
        spark, data_dir, newest[DEATH_SOURCE], newest[POPULATION_SOURCE], downloads.catalog_files(spark, data_dir), output, discharge_files=discharge_files
    ))
    store, folder = fs.FileSystem.from_uri(unpacked)
    store.delete_dir(folder)  # the tables are written, and the archives still hold this text
    return totals
