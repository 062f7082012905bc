"""Life expectancy, municipal ratios and readmission risks on rows whose results are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corazon.jobs import stays as stay_jobs
from corazon.plans import life_tables, readmission_risk
from corazon.operators.reshape import POPULATION_BAND_COLUMNS

DEATHS = ("ENT_RESID int, MUN_RESID int, SEXO int, EDAD int, CAUSA_DEF string, TIPO_DEFUN int, ANIO_OCUR int, MES_OCURR int, "
          "DIA_OCURR int, ANIO_NACIM int, MES_NACIM int, DIA_NACIM int")


def _death(state=1, town=1, sex=1, age=4090, cause="I219", year=2020):
    return (state, town, sex, age, cause, 1, year, 5, 5, 1930, 5, 5)


def test_expectancy_when_everyone_reaches_the_last_group(spark):
    people = spark.range(101).select(
        F.lit(1).alias("CLAVE_ENT"), F.lit(2020).alias("ANO"), F.lit("HOMBRES").alias("SEXO"),
        F.col("id").cast("int").alias("EDAD"), F.lit(10).cast("bigint").alias("POBLACION"),
    )
    deaths = spark.createDataFrame(
        [_death(), _death(cause=None), _death(age=4998), _death(state=33), _death(sex=9), _death(year=2014)], DEATHS
    )
    rows = life_tables.life_expectancy_gain(deaths, people).collect()
    assert len(rows) == 20
    known = [r for r in rows if r["ESPERANZA"] is not None]
    # 160 people of 85 and over and two deaths give 80 more years; one death gives 160.
    assert [(r["ANIO"], r["SEXO"], r["ESPERANZA"], r["ESPERANZA_SIN"], r["GANANCIA"]) for r in known] == [
        (2020, "HOMBRES", pytest.approx(165.0), pytest.approx(245.0), pytest.approx(80.0))
    ]


def test_municipal_ratio_by_hand(spark):
    schema = "CLAVE bigint, CLAVE_ENT int, ANO int, SEXO string, " + ", ".join(f"{c} bigint" for c in POPULATION_BAND_COLUMNS)

    def town(key, oldest, sex="HOMBRES"):
        return (key, key // 1000, 2020, sex, *[None] * 17, oldest)

    people = spark.createDataFrame([town(1001, 100), town(1002, 300), town(2001, None), town(2002, 5, "Hombres")], schema)
    deaths = spark.createDataFrame([_death(), _death(), _death(town=2), _death(town=2), _death(town=9), _death(town=None)], DEATHS)
    got = {(r[0], r[1]): tuple(r[2:]) for r in life_tables.municipal_mortality_ratio(deaths, people).collect()}
    # Four deaths among 400 people: one expected in the first town, three in the second.
    assert got == {(1, 1): (2, 1.0, 2.0), (1, 2): (2, 3.0, pytest.approx(2 / 3)), (2, 1): (0, 0.0, None)}


def test_later_stays_never_change_a_prediction_input(spark):
    schema = "PACIENTE bigint, ENTIDAD int, CLUES string, INGRESO date, ALTA date, SEXO int, EDAD int, AFECPRIN string, MOTEGRE int"

    def stay(month, age=70):
        return (1, 9, "A", dt.date(2023, month, 1), dt.date(2023, month, 9), 1, age, "I10", 1)

    columns = [*readmission_risk.NUMERIC, "reason"]

    def first_two(rows):
        frame = readmission_risk.episodes_with_history(spark.createDataFrame(rows, schema))
        return [tuple(r) for r in frame.orderBy("INICIO").select(columns).limit(2).collect()]

    early = first_two([stay(1, None), stay(2)])
    assert early == first_two([stay(1, None), stay(2), stay(3), stay(4)])
    assert None not in early[0] + early[1]


def test_risks_rank_readmissions_above_chance(spark, medium_dir):
    scored = stay_jobs.readmission_risk_scores(spark, medium_dir).toPandas()
    assert scored["RIESGO"].between(0, 1).all() and (scored["FIN"] >= dt.date(2024, 1, 1)).all()
    back, home = scored[scored["REINGRESO"]]["RIESGO"], scored[~scored["REINGRESO"]]["RIESGO"]
    area = scored["RIESGO"].rank()[scored["REINGRESO"]].sum() - len(back) * (len(back) + 1) / 2
    assert area / (len(back) * len(home)) >= 0.65
    assert abs(scored["RIESGO"].mean() - scored["REINGRESO"].mean()) <= 0.1
