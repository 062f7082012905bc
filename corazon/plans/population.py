"""Population projections: totals and age-band populations by state, year and sex.

The projection is one wide row per municipality, year and sex with a total and eighteen band
columns. States above 32 are dropped (the national rows, state 0, stay). Sums are taken first and
the state name is looked up on the aggregated rows, so the join touches one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.operators import POPULATION_BANDS, add_label, sum_bands, unpivot_bands
from corazon.sources.catalogs import Catalogs

MAX_STATE = 32
GROUP_KEYS = ("CLAVE_ENT", "ANO", "SEXO")
TOTAL_COLUMNS = ("CLAVE_ENT", "NOMBRE_ENTIDADES", "ANO", "SEXO", "POB_TOTAL")
BY_AGE_COLUMNS = ("CLAVE_ENT", "NOMBRE_ENTIDADES", "ANO", "SEXO", "RANGO_EDAD", "POBLACION_TOTAL")


def kept_population(population: DataFrame) -> DataFrame:
    return population.where(F.col("CLAVE_ENT") <= MAX_STATE)


def population_sums(population: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Total and band sums per state, year and sex, with the state name."""
    sums = sum_bands(kept_population(population), GROUP_KEYS)
    return add_label(sums, catalogs.states, F.col("CLAVE_ENT"), "NOMBRE_ENTIDADES")


def population_total(population: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Projected population per state, year and sex (SEXO compared exactly as stored)."""
    totals = kept_population(population).groupBy(*GROUP_KEYS).agg(F.sum("POB_TOTAL").alias("POB_TOTAL"))
    return add_label(totals, catalogs.states, F.col("CLAVE_ENT"), "NOMBRE_ENTIDADES").select(*TOTAL_COLUMNS)


def population_by_age(population: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Eighteen band rows per state, year and sex; bands are summed before reshaping."""
    sums = population_sums(population, catalogs)
    ids = ("CLAVE_ENT", "NOMBRE_ENTIDADES", "ANO", "SEXO")
    bands = {label: label for label in POPULATION_BANDS.values()}
    return unpivot_bands(sums, ids, bands, "POBLACION_TOTAL").select(*BY_AGE_COLUMNS)


def order_totals_for_write(df: DataFrame) -> DataFrame:
    return df.orderBy(*GROUP_KEYS)


def population_unpivot(population: DataFrame) -> DataFrame:
    """Every wide row as eighteen band rows, unfiltered; NULL band values kept."""
    ids = ("CLAVE", "CLAVE_ENT", "ANO", "SEXO")
    return unpivot_bands(population, ids, POPULATION_BANDS, "POBLACION")
