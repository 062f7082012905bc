"""The raw input tables, one Parquet table per name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DISCHARGES = "egresos"
DEATHS = "defunciones"
POPULATION = "poblacion"
STATES = "cat_entidades"
ICD10 = "cat_cie10"
CODES = "cat_codigos"
LANDED_LINES = "archivos_bronce"
ARCHIVES = "paquetes_zip"
PATIENT_STAYS = "estancias_paciente"
POPULATION_BY_YEAR_OF_AGE = "poblacion_edad"

# The thirteen fields of a discharge record, in the order of the yearly files.
DISCHARGE_FIELDS = (
    "ID", "INGRE", "EGRESO", "DIAS_ESTA", "CVEEDAD", "EDAD", "NACIOEN",
    "SEXO", "ENTIDAD", "MOTEGRE", "AFECPRIN", "VEZ", "MES_ESTADISTICO",
)
# Landed discharge rows: the record fields plus where and when they were downloaded.
SOURCE = "FUENTE"
SNAPSHOT = "FECHA_CORTE"
LANDED_DISCHARGE_COLUMNS = ("ID", SOURCE, SNAPSHOT) + DISCHARGE_FIELDS[1:]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
