import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from corazon.llm.merkle import folded, row_digest, siblings_digest, with_proofs
from tests.llm.rows import ODD_TEXTS, documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc):
    values = [None if v is None else str(v) for v in (doc.doc_id, doc.source, doc.lang, doc.n_chars, doc.text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def grow(leaves):
    """The last node over ``leaves`` and, per leaf, its siblings on every level as (left, right)."""
    ways, nodes, under = [[] for _ in leaves], leaves, [[n] for n in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for n in run:
                for member in under[n]:
                    ways[member].append(("".join(nodes[m] for m in run if m < n), "".join(nodes[m] for m in run if m > n)))
        nodes, under = [sha(*[nodes[n] for n in run]) for run in runs], [[m for n in run for m in under[n]] for run in runs]
    return nodes[0], ways


def expected(docs):
    by_tree = lambda d: (d.lang is not None, (d.lang or "").encode())
    trees = [list(g) for _, g in groupby(sorted(docs, key=lambda d: (*by_tree(d), d.doc_id, leaf(d))), by_tree)]
    grown = [grow([leaf(d) for d in tree]) for tree in trees]
    root, upper = grow([subroot for subroot, _ in grown])
    for tree, (subroot, ways), rest in zip(trees, grown, upper):
        for doc, way in zip(tree, ways):
            yield doc.doc_id, leaf(doc), subroot, root, sha(*[part for step in way + rest for part in step])


def proofs(docs):
    leaves = docs.withColumn("leaf", row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]))
    return with_proofs(leaves, "lang", "doc_id")


@pytest.mark.parametrize("count", [1, 25, 600])
def test_proofs_equal_a_tree_built_node_by_node(spark, count):
    texts = (ODD_TEXTS + [f"text {n}" for n in range(count)])[:count]
    docs = documents(spark, texts, extra=True)
    found = proofs(docs)
    rows = found.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("way")), folded(F.col("leaf"), F.col("way")).alias("again"), "size").collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected(docs.collect()))
    assert all(r.again == r.root and r["size"] == "other" for r in rows)


def test_many_trees_and_repeated_rows(spark):
    docs = documents(spark, [f"text {n}" for n in range(90)]).withColumn("lang", F.concat(F.lit("é"), F.col("doc_id") % 45))
    docs = docs.unionByName(docs.where("doc_id < 3"))
    rows = proofs(docs).select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("way"))).collect()
    assert sorted(map(tuple, rows)) == sorted(expected(docs.collect()))


def test_a_changed_row_no_longer_folds_to_the_root(spark):
    found = proofs(documents(spark, [f"text {n}" for n in range(30)]))
    changed = F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    assert [r.doc_id for r in found.where(folded(changed, F.col("way")) != F.col("root")).collect()] == [7]


def test_empty_table(spark):
    assert proofs(documents(spark, ["a"]).limit(0)).count() == 0
