"""Registered deaths: the labelled heart-disease death detail and its summary counts.

A death is kept when its underlying cause starts with ``I``, every required field is present
(unknown date parts count as missing) and the state of residence is at most 32. Dates are built
from their parts, the packed age is decoded into years and codes get their catalog labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.functions import (
    age_band,
    date_from_parts,
    decode_packed_age,
    decode_packed_age_original,
    sentinel_to_null,
    sex_label_from_code,
    starts_with_code,
)
from corazon.operators import add_label
from corazon.sources.catalogs import DEATH_TYPE, Catalogs

HEART_PREFIX = "I"
DEATH_DATE_PARTS = ("DIA_OCURR", "MES_OCURR", "ANIO_OCUR")
BIRTH_DATE_PARTS = ("DIA_NACIM", "MES_NACIM", "ANIO_NACIM")
DATE_PARTS = DEATH_DATE_PARTS + BIRTH_DATE_PARTS
REQUIRED_FIELDS = ("ENT_RESID", "CAUSA_DEF", "SEXO", "EDAD", "TIPO_DEFUN") + DATE_PARTS
MAX_STATE = 32
SUMMARY_YEARS = (2015, 2024)

DETAIL_COLUMNS = (
    "ENT_RESID", "NOMBRE_ENTIDADES_RESIDENCIA", "ANIO_OCUR", "FECHA_OCURR", "FECHA_NACIM", "SEXO", "EDAD",
    "CAUSA_DEF", "DESCRIPCION_CAUSA", "TIPO_DEFUN", "DESCRIPCION_TIPO_DEF",
)
SUMMARY_KEYS = ("ENT_RESID", "NOMBRE_ENTIDADES_RESIDENCIA", "ANIO_OCUR", "SEXO", "RANGO_EDAD")

# Age rules: the corrected decoding, or the one of the first published tables.
AGE_RULES = {"corrected": decode_packed_age, "original": decode_packed_age_original}


def heart_deaths(deaths: DataFrame) -> DataFrame:
    """Heart-disease deaths with unknown date parts (99, 999, 9999) turned into NULL."""
    return deaths.where(starts_with_code("CAUSA_DEF", HEART_PREFIX)).withColumns(
        {p: sentinel_to_null(p) for p in DATE_PARTS}
    )


def has_required_fields() -> Column:
    present = F.lit(True)
    for c in REQUIRED_FIELDS:
        present = present & F.col(c).isNotNull()
    return present


def death_records(deaths: DataFrame) -> DataFrame:
    """Kept heart-disease deaths, before catalog lookups and decoding."""
    return heart_deaths(deaths).where(has_required_fields() & (F.col("ENT_RESID") <= MAX_STATE))


def mortality_detail(deaths: DataFrame, catalogs: Catalogs, age_rule: str = "corrected") -> DataFrame:
    """The labelled heart-disease death detail: one row per kept death and catalog match."""
    decode = AGE_RULES[age_rule]
    df = death_records(deaths).withColumns(
        {
            "FECHA_OCURR": date_from_parts(*DEATH_DATE_PARTS),
            "FECHA_NACIM": date_from_parts(*BIRTH_DATE_PARTS),
            "EDAD": decode("EDAD"),
            "SEXO": sex_label_from_code("SEXO"),
        }
    )
    df = add_label(df, catalogs.icd10, F.col("CAUSA_DEF"), "DESCRIPCION_CAUSA")
    df = add_label(df, catalogs.code(DEATH_TYPE), F.col("TIPO_DEFUN"), "DESCRIPCION_TIPO_DEF")
    df = add_label(df, catalogs.states, F.col("ENT_RESID"), "NOMBRE_ENTIDADES_RESIDENCIA")
    return df.select(*DETAIL_COLUMNS)


def mortality_summary(detail: DataFrame, years: tuple[int, int] = SUMMARY_YEARS) -> DataFrame:
    """Deaths of the year range counted by state, state name, year, sex and age band."""
    in_range = detail.where(F.col("ANIO_OCUR").between(*years)).withColumn("RANGO_EDAD", age_band("EDAD"))
    return in_range.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("TOTAL_MUERTES"))
