"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.llm.workspace import written


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Per node ``a`` of links ``a, b``: the smallest node among itself and its neighbours.

    Written out, so the join that follows has two plain inputs and a node with very many
    neighbours can be split over tasks.
    """
    return written(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest-neighbour")


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node, component`` for every node that is not itself the smallest of its component.
    Links are turned into stars by two alternating steps: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours. The number of passes grows with the logarithm
    of the longest chain. Self-links and repeated links change nothing; no links give no rows.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = written(links.where("a != b").select(high, low).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_towards_smallest(both), "a").where("b > a")
        links = written(larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large-star")
        joined = links.join(_towards_smallest(links), "a")
        ends = F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        links = written(joined.select(ends.alias("link")).select("link.*").where("a != b").distinct(), "small-star")
