"""Indicators that need deaths and people at fine detail: life expectancy and municipal death ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.functions import UNKNOWN_BAND, age_band, decode_packed_age, sex_label_from_code, starts_with_code
from corazon.functions.codes import MEN, WOMEN
from corazon.operators import POPULATION_BANDS
from corazon.plans.mortality import HEART_PREFIX, SUMMARY_YEARS, death_records
from corazon.plans.population_reports import STATE_RANGE

LAST_AGE = 85  # stands for 85 and over
MUNICIPALITY_CODES = 1000  # a municipality key is the state code followed by three digits
CELL = ("ENTIDAD", "MUNICIPIO", "SEXO", "RANGO_EDAD")


def _expectancy(ages: Column, deaths: str) -> Column:
    """Life expectancy at birth from one group's ages, an array of (age, people, deaths) in age order."""

    def rate(age: Column) -> Column:
        return F.try_divide(age[deaths], age["people"])

    start = F.struct(F.lit(1.0).alias("alive"), F.lit(0.0).alias("years"))

    def live_through(state: Column, age: Column) -> Column:
        left = state["alive"] * (1 - F.least(rate(age) / (1 + rate(age) / 2), F.lit(1.0)))
        return F.struct(left.alias("alive"), (state["years"] + (state["alive"] + left) / 2).alias("years"))

    closed = F.aggregate(F.slice(ages, 1, LAST_AGE), start, live_through)
    last = F.element_at(ages, -1)
    complete = F.forall(ages, lambda age: age["people"] > 0) & (last[deaths] > 0)
    return F.when(complete, closed["years"] + F.try_divide(closed["alive"], rate(last)))


def life_expectancy_gain(deaths: DataFrame, population: DataFrame, years: tuple[int, int] = SUMMARY_YEARS) -> DataFrame:
    """Life expectancy at birth per year and sex, with and without heart-disease deaths.

    Both inputs are first summed to one row per year, sex and single year of age. A year and sex
    without people at some age, or without deaths in the open last group, has no expectancy.
    """
    dead = (
        deaths.where(F.col("ENT_RESID").between(*STATE_RANGE) & F.col("SEXO").isin(1, 2) & F.col("ANIO_OCUR").between(*years))
        .select(
            F.col("ANIO_OCUR").alias("ANIO"), sex_label_from_code("SEXO").alias("SEXO"),
            decode_packed_age("EDAD").alias("age"),
            (~F.coalesce(starts_with_code("CAUSA_DEF", HEART_PREFIX), F.lit(False))).cast("int").alias("other"),
        )
        .where("age IS NOT NULL")  # least() would count an unknown age in the last group
        .groupBy("ANIO", "SEXO", F.least("age", F.lit(LAST_AGE)).alias("age"))
        .agg(F.count(F.lit(1)).alias("all_deaths"), F.sum("other").alias("other_deaths"))
    )
    people = (
        population.where(F.col("CLAVE_ENT").between(*STATE_RANGE) & F.col("SEXO").isin(MEN, WOMEN) & F.col("ANO").between(*years))
        .where("EDAD IS NOT NULL")
        .groupBy(F.col("ANO").alias("ANIO"), "SEXO", F.least("EDAD", F.lit(LAST_AGE)).alias("age"))
        .agg(F.sum("POBLACION").alias("people"))
    )
    grid = deaths.sparkSession.range(1).select(F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("ANIO"))
    grid = grid.withColumn("SEXO", F.explode(F.array(F.lit(MEN), F.lit(WOMEN))))
    grid = grid.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(LAST_AGE))))
    keys = ["ANIO", "SEXO", "age"]
    cells = grid.join(people, keys, "left").join(dead, keys, "left").fillna(0, ["people", "all_deaths", "other_deaths"])
    # At most 86 ages per group.
    lives = cells.groupBy("ANIO", "SEXO").agg(
        F.sort_array(F.collect_list(F.struct("age", "people", "all_deaths", "other_deaths"))).alias("ages")
    )
    both = lives.select(
        "ANIO", "SEXO",
        _expectancy(F.col("ages"), "all_deaths").alias("ESPERANZA"),
        _expectancy(F.col("ages"), "other_deaths").alias("ESPERANZA_SIN"),
    )
    return both.withColumn("GANANCIA", F.col("ESPERANZA_SIN") - F.col("ESPERANZA"))


def municipal_mortality_ratio(
    deaths: DataFrame, population: DataFrame, years: tuple[int, int] = SUMMARY_YEARS
) -> DataFrame:
    """Heart-disease deaths of each municipality against those its people's age and sex let one expect.

    The expected number applies the death rate of all municipalities together, per sex and age band,
    to the municipality's own people. Deaths in a municipality without population are left out.
    """
    bands = F.map_from_arrays(
        F.array(*[F.lit(label) for label in POPULATION_BANDS.values()]),
        F.array(*[F.coalesce(F.sum(c), F.lit(0)) for c in POPULATION_BANDS]),
    )
    people = (
        population.where(F.col("CLAVE_ENT").between(*STATE_RANGE) & F.col("ANO").between(*years) & F.col("SEXO").isin(MEN, WOMEN))
        .groupBy(F.col("CLAVE_ENT").alias("ENTIDAD"), (F.col("CLAVE") % MUNICIPALITY_CODES).cast("int").alias("MUNICIPIO"), "SEXO")
        .agg(bands.alias("bands"))
        .select("ENTIDAD", "MUNICIPIO", "SEXO", F.explode("bands").alias("RANGO_EDAD", "people"))
    )
    dead = (
        death_records(deaths)
        .where(F.col("ANIO_OCUR").between(*years) & F.col("SEXO").isin(1, 2))
        .select(
            F.col("ENT_RESID").alias("ENTIDAD"), F.col("MUN_RESID").alias("MUNICIPIO"),
            sex_label_from_code("SEXO").alias("SEXO"), age_band(decode_packed_age("EDAD")).alias("RANGO_EDAD"),
        )
        .where(F.col("RANGO_EDAD") != UNKNOWN_BAND)
        .groupBy(*CELL)
        .agg(F.count(F.lit(1)).alias("dead"))
        .join(people.select("ENTIDAD", "MUNICIPIO").distinct(), ["ENTIDAD", "MUNICIPIO"], "left_semi")
    )
    cells = people.unionByName(dead, allowMissingColumns=True).fillna(0, ["people", "dead"])
    rates = cells.groupBy("SEXO", "RANGO_EDAD").agg(F.try_divide(F.sum("dead"), F.sum("people")).alias("rate"))
    # Two sexes by eighteen bands: never more than 36 rows.
    expected = F.col("people") * F.coalesce(F.col("rate"), F.lit(0.0))
    return (
        cells.join(F.broadcast(rates), ["SEXO", "RANGO_EDAD"])
        .groupBy("ENTIDAD", "MUNICIPIO")
        .agg(F.sum("dead").alias("MUERTES"), F.sum(expected).alias("ESPERADAS"))
        .withColumn("RAZON", F.try_divide("MUERTES", "ESPERADAS"))
    )
