"""Delimited fact files (deaths, population) read by header name with declared column types.

Values are read as text and cast by column name, so there is no schema-inference pass over the
data and a malformed value becomes NULL instead of failing the job or turning the column to text.
Column names are upper-cased first; columns without a declared type stay text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corazon.operators import uppercase_columns
from corazon.sources.death_files import DEATH_FIELDS, TEXT_FIELDS
from corazon.operators.reshape import POPULATION_BAND_COLUMNS

DEATH_TYPES = {c: ("string" if c in TEXT_FIELDS else "int") for c in DEATH_FIELDS}
POPULATION_TYPES = {
    "CLAVE": "bigint", "CLAVE_ENT": "int", "ANO": "int", "SEXO": "string", "POB_TOTAL": "bigint",
    **{c: "bigint" for c in POPULATION_BAND_COLUMNS},
}


def reject_workbooks(paths: Iterable[str]) -> None:
    """Raise if a path names an Excel workbook, which would otherwise be read as garbled text."""
    workbooks = sorted(p for p in paths if p.lower().endswith((".xls", ".xlsx")))
    if workbooks:
        raise ValueError(f"Excel workbooks can't be read, save them as delimited text first: {', '.join(workbooks)}")


def empty_to_null(name: str) -> Column:
    """A text field as read from a file, NULL where it was empty, quoted or not."""
    return F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name)


def read_typed_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Read delimited files with a header; declared columns are cast by name, the rest kept as text."""
    reject_workbooks([path])
    raw = uppercase_columns(spark.read.csv(path, sep=sep, encoding=encoding, header=True, inferSchema=False, quote='"', escape='"'))
    return raw.select(
        *[
            F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types and types[c] != "string" else empty_to_null(c)
            for c in raw.columns
        ]
    )


def read_deaths_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    return read_typed_csv(spark, path, DEATH_TYPES, sep, encoding)


def read_population_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    return read_typed_csv(spark, path, POPULATION_TYPES, sep, encoding)
