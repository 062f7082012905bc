"""Contacts and rankings on small crowded hospitals, made up so that patients meet again and again."""

import datetime as dt
import random

import duckdb
import numpy as np
import pandas as pd

from corazon.plans import reference_sql
from corazon.plans.hospital_networks import heart_transfers, infection_contacts, referral_ranking
from tests.compare import assert_same_rows

COLUMNS = "PACIENTE long, ENTIDAD int, CLUES string, INGRESO date, ALTA date, SEXO int, EDAD int, AFECPRIN string, MOTEGRE int"


def stays(seed: int, count: int, patients: int, hospitals: int):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        begin = dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(60))
        end = rng.choice([None, *[begin + dt.timedelta(rng.choice([-1, 0, 1, 2, 5, 30])) for _ in range(9)]])
        hospital = rng.choice([None, *[f"H{rng.randrange(hospitals)}"] * 20])
        rows.append((rng.randrange(patients), 1, hospital, begin, end, 1, 50, rng.choice(["A09", "B20", "I21", "I50", "a09", None]), rng.choice([1, 4, 4, 5, None])))
    return rows + rows[:5]


def test_contacts_equal_a_join_of_all_pairs(spark):
    rows = stays(1, 400, 40, 3)
    con = duckdb.connect()
    con.register("found", pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")]))
    con.execute("CREATE TABLE estancias_paciente AS SELECT * REPLACE (INGRESO::DATE AS INGRESO, ALTA::DATE AS ALTA) FROM found")
    assert_same_rows(infection_contacts(spark.createDataFrame(rows, COLUMNS)), con, reference_sql("hospital_infection_contacts"))


def test_ranking_solves_its_equations(spark):
    found = spark.createDataFrame(stays(2, 300, 60, 12), COLUMNS)
    links = {(r.ORIGEN, r.DESTINO): r.TRASLADOS for r in heart_transfers(found).collect()}
    kept = {tuple(r) for r in found.collect() if r.CLUES and r.ALTA and r.ALTA >= r.INGRESO}
    sent = [r for r in kept if r[8] == 4 and (r[7] or "").startswith("I")]
    pairs = [(a[2], b[2]) for a in sent for b in kept if a[0] == b[0] and a[2] != b[2] and abs((b[3] - a[4]).days) <= 1]
    assert links == {pair: pairs.count(pair) for pair in pairs} and links
    # One hospital that sends nobody on.
    links["H0", "END"] = 3
    rows = referral_ranking(spark.createDataFrame([(*pair, n) for pair, n in links.items()], "ORIGEN string, DESTINO string, TRASLADOS long")).collect()
    names = sorted({name for pair in links for name in pair})
    out = {name: sum(n for (a, _), n in links.items() if a == name) for name in names}
    moves = np.array([[links.get((a, b), 0) / out[a] if out[a] else 1 / len(names) for a in names] for b in names])
    expected = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    assert sorted(r.CLUES for r in rows) == names
    for row in rows:
        assert abs(row.CENTRALIDAD - expected[names.index(row.CLUES)]) < 1e-9
        assert row.ENVIADOS == out[row.CLUES] and row.RECIBIDOS == sum(n for (_, b), n in links.items() if b == row.CLUES)


def test_no_transfers_no_ranking(spark):
    assert referral_ranking(heart_transfers(spark.createDataFrame([], COLUMNS))).count() == 0
