"""Approximate and sampled outputs stay within their stated error bounds of exact answers."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from corazon.jobs import reports, silver


def _rank_ok(sorted_values, value, q, slack):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack * n


def test_stay_quantiles_within_rank_bound(spark, medium_dir):
    detail = silver.discharge_detail(spark, medium_dir).where(F.col("DIAS_ESTA").isNotNull())
    values = defaultdict(list)
    for r in detail.select("ENTIDAD", "DIAS_ESTA").collect():
        values[r[0]].append(r[1])
    result = reports.approx_stay_quantiles(spark, medium_dir).collect()
    assert len(result) == len(values)
    for r in result:
        vs = sorted(values[r["ENTIDAD"]])
        assert r["N"] == len(vs)
        for q, name in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            assert _rank_ok(vs, r[name], q, 0.01), (r["ENTIDAD"], name)


def test_approx_median_age_within_rank_bound(spark, medium_dir):
    exact = {(r[0], r[1]): r for r in reports.median_age_at_death(spark, medium_dir).collect()}
    detail = silver.mortality_detail(spark, medium_dir).where(F.col("EDAD").isNotNull())
    ages = defaultdict(list)
    for r in detail.select("ENT_RESID", "ANIO_OCUR", "EDAD").collect():
        ages[(r[0], r[1])].append(r[2])
    for r in reports.approx_median_age_at_death(spark, medium_dir).collect():
        key = (r[0], r[1])
        assert r["MUERTES"] == exact[key]["MUERTES"]
        assert _rank_ok(sorted(ages[key]), r["MEDIANA"], 0.5, 0.01)


def test_lower_median_is_exact(spark, medium_dir):
    detail = silver.mortality_detail(spark, medium_dir).where(F.col("EDAD").isNotNull())
    ages = defaultdict(list)
    for r in detail.select("ENT_RESID", "ANIO_OCUR", "EDAD").collect():
        ages[(r[0], r[1])].append(r[2])
    for r in reports.median_age_at_death(spark, medium_dir).collect():
        vs = sorted(ages[(r[0], r[1])])
        assert r["MEDIANA"] == vs[math.ceil(len(vs) / 2) - 1]


def test_distinct_causes_within_five_percent(spark, medium_dir):
    rows = silver.discharge_latest_snapshot(spark, medium_dir).select("ENTIDAD", "AFECPRIN").collect()
    codes, counts = defaultdict(set), Counter()
    for state, code in rows:
        counts[state] += 1
        if code is not None:
            codes[state].add(code)
    for r in reports.approx_distinct_causes(spark, medium_dir).collect():
        assert r["FILAS"] == counts[r["ENTIDAD"]]
        assert abs(r["CODIGOS"] - len(codes[r["ENTIDAD"]])) <= 0.05 * len(codes[r["ENTIDAD"]])


def test_heavy_hitters(spark, medium_dir):
    rows = silver.discharge_latest_snapshot(spark, medium_dir).select("AFECPRIN").collect()
    n = len(rows)
    exact = Counter(r[0] for r in rows if r[0] is not None)
    got = {r[0]: r[1] for r in reports.heavy_hitter_causes(spark, medium_dir).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_sample_is_seeded_and_within_bounds(spark, medium_dir):
    detail = silver.discharge_detail(spark, medium_dir)
    per_state = Counter(r[0] for r in detail.select("ENTIDAD").collect())
    first = reports.stratified_discharge_sample(spark, medium_dir).collect()
    second = reports.stratified_discharge_sample(spark, medium_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    sampled = Counter(r["ENTIDAD"] for r in first)
    for state, n in per_state.items():
        assert abs(sampled[state] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    keys = Counter(tuple(r) for r in detail.select("ID", "ENTIDAD", "ANIO", "EGRESO", "EDAD", "SEXO", "AFECPRIN").collect())
    assert all(keys[tuple(r)] >= c for r, c in Counter(tuple(r) for r in first).items())
