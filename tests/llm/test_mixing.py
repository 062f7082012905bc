import re
from collections import Counter, defaultdict

from corazon.llm.mixing import mix_plan, mixed_documents, source_targets
from tests.llm.rows import ODD_TEXTS, documents


def plain_targets(sizes):
    """Share by weight, cut at three times the source, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return target | share
        for s in above:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            free.remove(s)
    return target


def test_targets_share_the_excess(spark):
    for sizes in ({"b": 10, "a": 1000, "c": 500, "é": 3, "B": 0, None: 70}, {"x": 5}, {f"s{n}": n * n for n in range(40)}):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(table).collect()}
        expected = plain_targets(sizes)
        assert found.keys() == expected.keys() and all(abs(found[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in found)


def test_mix_comes_near_its_targets(spark):
    texts = [*ODD_TEXTS, *["word " * (n % 37) for n in range(900)]]
    docs = documents(spark, texts, extra=True)
    plan = mix_plan(docs).collect()
    taken, target = defaultdict(int), {}
    for r in plan:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and 0 <= r.copies <= 3
        taken[r.doc_id % 3] += r.size * r.copies
        target[r.doc_id % 3] = r.target
    longest = {s: max(r.size for r in plan if r.doc_id % 3 == s) for s in target}
    assert len(plan) == len(texts) and all(abs(taken[s] - target[s]) <= 0.02 * target[s] + longest[s] / 2 for s in target)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert mix_plan(docs).count() == 0 and mixed_documents(docs).count() == 0


def test_sources_of_few_documents_come_near_their_targets(spark):
    texts = ["w " * (50 + 37 * (n * 7919 % 23)) for n in range(60)]
    docs = spark.createDataFrame([(n, t, f"s{n % 6}") for n, t in enumerate(texts)], "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for row in mix_plan(docs).join(docs, "doc_id").collect():
        taken[row.source] += row["size"] * row.copies
        target[row.source] = row.target
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)
