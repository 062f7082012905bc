from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from corazon.plans.discharges import latest_snapshot
from corazon.session import shared_dir, work_dir
from corazon.sources import tables
from corazon.sources.catalogs import CatalogFile, Catalogs
from corazon.sources.delimited import read_deaths_csv, read_population_csv
from corazon.sources.landed_files import read_discharge_files


class Inputs:
    """Lazy access to the raw tables of one data folder, and the job's output folder."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.spark = spark
        self.data_dir = data_dir
        self.job = job
        shared_dir(spark)  # jobs that checkpoint need its folder

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @property
    def discharges(self) -> DataFrame:
        return self.table(tables.DISCHARGES)

    @property
    def current_discharges(self) -> DataFrame:
        """Landed discharge rows of the newest snapshot of each source."""
        return latest_snapshot(self.discharges)

    @property
    def deaths(self) -> DataFrame:
        return self.table(tables.DEATHS)

    @property
    def population(self) -> DataFrame:
        return self.table(tables.POPULATION)

    @cached_property
    def catalogs(self) -> Catalogs:
        return Catalogs.read(self.spark, self.data_dir)

    def output(self, table: str) -> str:
        return f"{work_dir(self.spark, self.data_dir, self.job)}/{table}"


@dataclass(frozen=True)
class FileInputs:
    """The same inputs as delimited text files with a header line, and the folder for the results.

    Discharge files lie anywhere under their folder and are named ``<source>_<yyyyMMdd>.<extension>``.
    """

    spark: SparkSession
    discharge_dir: str
    deaths_file: str
    population_file: str
    catalog_files: list[CatalogFile]
    output_dir: str
    encoding: str = "UTF-8"
    #: Discharge files to read instead of the newest ones in their folder.
    discharge_files: tuple[str, ...] | None = None

    @property
    def current_discharges(self) -> DataFrame:
        return read_discharge_files(self.spark, self.discharge_dir, encoding=self.encoding, newest_only=True, paths=self.discharge_files)

    @property
    def deaths(self) -> DataFrame:
        return read_deaths_csv(self.spark, self.deaths_file, encoding=self.encoding)

    @property
    def population(self) -> DataFrame:
        return read_population_csv(self.spark, self.population_file, encoding=self.encoding)

    @cached_property
    def catalogs(self) -> Catalogs:
        return Catalogs.from_files(self.spark, self.catalog_files)

    def output(self, table: str) -> str:
        return f"{self.output_dir.rstrip('/')}/{table}"
