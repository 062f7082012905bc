"""Linking two small made-up files, with pairs worked out by comparing everyone with everyone."""

import random

from pyspark.sql import functions as F

from corazon.plans.record_linkage import _scored, candidate_pairs

GROUPS = (("a",), ("b", "c"), ("d",), ("e",))


def test_each_pair_comes_once_and_scoring_needs_no_shuffle(spark):
    rng = random.Random(3)
    one, two = ([(n, *[rng.choice([None, 1, 2, 3]) for _ in range(5)]) for n in range(60)] for _ in range(2))
    left, right = (spark.createDataFrame(rows, "id long, a int, b int, c int, d int, e int") for rows in (one, two))
    pairs = candidate_pairs(left, right, GROUPS)
    expected = {}
    for x in one:
        for y in two:
            a, b, c, d, e = same = [p == q for p, q in zip(x[1:], y[1:])]
            if a + (b and c) + d + e >= 3:
                expected[x[0], y[0]] = sum(agrees << n for n, agrees in enumerate(same))
    found = [(r.left_id, r.right_id, r.agree) for r in pairs.collect()]
    assert sorted(found) == sorted((*ids, agree) for ids, agree in expected.items()) and found
    partners = pairs.groupBy("left_id").agg(F.collect_list(F.struct("right_id", "agree", "rarity")).alias("partners")).checkpoint()
    scored = _scored(partners, [0.9] * 5, 0.5, 60)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.groupBy("left_id").agg(F.sum("probability").alias("p")).where("p > 1").count() == 0
