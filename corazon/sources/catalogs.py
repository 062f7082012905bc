"""Code catalogs: states, ICD-10 diagnoses and the small coded-value catalogs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corazon.operators import CatalogLookup, union_by_name
from corazon.sources.delimited import reject_workbooks
from corazon.sources.tables import CODES, ICD10, STATES, read_table

STATES_NAME = "ENTIDADES"
ICD10_NAME = "CIE10"
# Names of the coded-value catalogs kept together in one table.
DEATH_TYPE = "TIPO_DEF"
YES_NO = "SINO"
SEX = "SEXO"
DISCHARGE_REASON = "MOT_EGRESO"
MONTHS = "MESES"
OCCASION = "VEZ"


def catalog_entries(states: DataFrame, icd10: DataFrame, codes: DataFrame) -> DataFrame:
    """All catalogs as one long table (CATALOGO, CLAVE as text, DESCRIP), repeated keys kept."""
    return (
        states.select(F.lit(STATES_NAME).alias("CATALOGO"), F.col("EDO").cast("string").alias("CLAVE"), "DESCRIP")
        .unionByName(icd10.select(F.lit(ICD10_NAME).alias("CATALOGO"), "CLAVE", F.col("NOMBRE").alias("DESCRIP")))
        .unionByName(codes.select("CATALOGO", F.col("CLAVE").cast("string").alias("CLAVE"), "DESCRIP"))
    )


@dataclass(frozen=True)
class Catalogs:
    """Every lookup the pipelines use, each projected to (key, label) with a known size."""

    states: CatalogLookup
    icd10: CatalogLookup
    codes: dict[str, CatalogLookup]

    def code(self, name: str) -> CatalogLookup:
        return self.codes[name]

    @classmethod
    def from_tables(cls, states: DataFrame, icd10: DataFrame, codes: DataFrame) -> Catalogs:
        # One small job counts every catalog, so each lookup knows whether it may be broadcast.
        sizes = {
            r["CATALOGO"]: r["count"]
            for r in catalog_entries(states, icd10, codes).groupBy("CATALOGO").count().collect()
        }
        state_entries = states.select(F.col("EDO").alias("key"), F.col("DESCRIP").alias("label"))
        icd_entries = icd10.select(F.col("CLAVE").alias("key"), F.col("NOMBRE").alias("label"))
        code_lookups = {}
        for name in (DEATH_TYPE, YES_NO, SEX, DISCHARGE_REASON, MONTHS, OCCASION):
            entries = codes.where(F.col("CATALOGO") == name).select(
                F.col("CLAVE").alias("key"), F.col("DESCRIP").alias("label")
            )
            code_lookups[name] = CatalogLookup(name, entries, sizes.get(name, 0))
        return cls(
            CatalogLookup(STATES_NAME, state_entries, sizes.get(STATES_NAME, 0)),
            CatalogLookup(ICD10_NAME, icd_entries, sizes.get(ICD10_NAME, 0)),
            code_lookups,
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalogs:
        return cls.from_tables(
            read_table(spark, data_dir, STATES), read_table(spark, data_dir, ICD10), read_table(spark, data_dir, CODES)
        )

    @classmethod
    def from_files(cls, spark: SparkSession, specs: list[CatalogFile]) -> Catalogs:
        """The lookups from catalog files; keys other than diagnosis codes are integers."""
        files = load_catalog_files(spark, specs)
        key = F.col("CLAVE").try_cast("int")
        states = files.pop(STATES_NAME).select(key.alias("EDO"), "DESCRIP")
        icd10 = files.pop(ICD10_NAME).select("CLAVE", F.col("DESCRIP").alias("NOMBRE"))
        return cls.from_tables(states, icd10, union_by_name(files.values()).withColumn("CLAVE", key))


@dataclass(frozen=True)
class CatalogFile:
    """A catalog kept as a delimited text file with a header line."""

    name: str
    path: str
    key: str
    label: str
    sep: str = "|"
    encoding: str = "UTF-8"


def read_catalog_file(spark: SparkSession, spec: CatalogFile) -> DataFrame:
    """One catalog file as (CATALOGO, CLAVE, DESCRIP), every value kept as text.

    Keys are read as text, so no inference pass is made and codes keep their written form.
    """
    reject_workbooks([spec.path])
    raw = spark.read.csv(spec.path, sep=spec.sep, encoding=spec.encoding, header=True, inferSchema=False)
    return raw.select(F.lit(spec.name).alias("CATALOGO"), F.col(spec.key).alias("CLAVE"), F.col(spec.label).alias("DESCRIP"))


def load_catalog_files(spark: SparkSession, specs: list[CatalogFile]) -> dict[str, DataFrame]:
    """One lookup table per catalog file, each with its own delimiter and encoding."""
    return {spec.name: read_catalog_file(spark, spec) for spec in specs}
