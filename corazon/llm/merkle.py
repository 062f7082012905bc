"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every row.

Rows are leaves. Each tree joins runs of eight consecutive nodes into a parent, until one node is
left. The trees' last nodes are joined in the same manner into the root of the dataset.

A parent's children are spread over eight columns by conditional aggregates. Hashing the
concatenated columns gives the parent. A child's siblings are the same columns without its own, so
proofs come from the same rows. They are handed down from the root one level at a time, and only
the last step touches every leaf.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.llm.workspace import ranked, written
from corazon.operators import bounded_broadcast

FANOUT = 8


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' concatenation, as lowercase hex text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row. Lengths stand before values, and ``-`` for NULL, so no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _siblings(slots: Sequence[int]) -> str:
    """SQL of the concatenated digests in some of a parent's slots."""
    return f"concat({', '.join(["''", *[f"coalesce(slot{n}.hash, '')" for n in slots]])})"


def _spread(nodes: DataFrame) -> DataFrame:
    """Nodes over the slots of their parents: ``tree, place, nodes, slot0, slot1, ...``.

    ``nodes`` is the number of nodes on the level and ``place`` a node's position there. Slots are NULL
    where a run is short.
    """
    slots = [F.expr(f"max(if(place % {FANOUT} = {n}, node, NULL)) AS slot{n}") for n in range(FANOUT)]
    return nodes.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), "nodes").agg(*slots)


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``tree, place, nodes, node``, lowest first, and each tree's last node.

    A tree of one leaf has a row on the first level too, but its last node is the leaf itself.
    """
    levels, last = [written(_spread(leaves), "tree-level")], None
    while True:
        parent = f"if(nodes = 1, slot0.hash, sha2({_siblings(range(FANOUT))}, 256))"
        above = levels[-1].selectExpr("tree", "place", f"(nodes + {FANOUT - 1}) div {FANOUT} AS nodes", f"named_struct('hash', {parent}) AS node")
        ended = above.where("nodes = 1").select("tree", "node.hash")
        last = ended if last is None else last.unionByName(ended)
        higher = written(_spread(above.where("nodes > 1")), "tree-level")
        if higher.isEmpty():
            return levels, written(last, "tree-ends")
        levels.append(higher)


def _children(level: DataFrame) -> DataFrame:
    """Every node below a level whose rows know their way to the root, with its own ``way``."""
    children = []
    for n in range(FANOUT):
        step = f"array(named_struct('left', {_siblings(range(n))}, 'right', {_siblings(range(n + 1, FANOUT))}))"
        child = f"named_struct('place', place * {FANOUT} + {n}, 'node', slot{n}, 'way', if(nodes = 1, way, concat({step}, way)))"
        children.append(f"if(slot{n} IS NULL, NULL, {child})")
    return level.selectExpr("tree", "end", f"explode(array_compact(array({', '.join(children)}))) AS child").select("tree", "end", "child.*")


def _leaves_with_ways(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """Leaves with their way to the root, given each tree's last node and its way: ``tree, end, way``."""
    found = None
    for level in reversed(levels):
        parents = level.where(F.col("nodes") <= FANOUT).join(ends, "tree")
        if found is not None:
            handed_down = written(found.drop("node"), "ways")
            parents = parents.unionByName(level.where(F.col("nodes") > FANOUT).join(handed_down, ["tree", "place"]))
        found = _children(parents)
    return found


def with_proofs(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """``rows`` (with their digest in ``leaf``) plus ``subroot``, ``root`` and ``way``.

    Each value of ``tree`` has a tree of its own, NULL included, whose leaves ascend by ``order`` and
    then by digest. The trees are joined in the order of their values, NULL first. ``way`` lists the
    digests left and right of the node on every level from the leaf to ``root``: see ``folded`` and
    ``siblings_digest``. Repeated rows are leaves of their own. No rows have no root. Columns named like
    a result are replaced.
    """
    carried = F.struct(*[F.col(f"`{name}`") for name in rows.columns if name not in ("subroot", "root", "way")])
    placed, _ = ranked(
        rows.select(F.col(tree).alias("name"), F.col(order).alias("key"), F.col("leaf").alias("hash"), carried.alias("row")),
        F.col("name").asc_nulls_first(), "key", "hash", label="leaves",
    )
    # The rank of its first leaf names a tree and gives its place among the trees.
    trees = written(placed.groupBy("name").agg(F.min("__rank").alias("tree"), F.count("*").alias("nodes")), "trees")
    count = trees.count()
    known = bounded_broadcast(trees.withColumnRenamed("name", "__name"), count)
    leaves = placed.join(known, F.col("name").eqNullSafe(F.col("__name")))
    levels, ends = _levels(leaves.select("tree", (F.col("__rank") - F.col("tree")).alias("place"), "nodes", F.struct("hash", "row").alias("node")))

    joined, _ = ranked(ends, "tree", label="subroots")
    subroots = joined.select(F.lit(0).cast("long").alias("tree"), F.col("__rank").alias("place"), F.lit(count).cast("long").alias("nodes"), F.struct("hash", "tree").alias("node"))
    upper, root = _levels(subroots)
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    found = _leaves_with_ways(upper, root.select("tree", F.col("hash").alias("end"), nothing.alias("way")))
    ways = written(found.select("node.tree", F.struct(F.col("node.hash").alias("subroot"), F.col("end").alias("root")).alias("end"), "way"), "ways")
    return _leaves_with_ways(levels, bounded_broadcast(ways, count)).select("node.row.*", "end.*", "way")


def folded(leaf: Column, way: Column) -> Column:
    """The root that follows from a leaf's digest and its way; another than the manifest's proves a change."""
    return F.aggregate(way, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings_digest(way: Column) -> Column:
    """Digest of all siblings on the way to the root, from the leaf's level up and left to right."""
    return digest(F.array_join(F.transform(way, lambda step: F.concat(step["left"], step["right"])), ""))
