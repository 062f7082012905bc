"""Near-duplicate detection with SimHash fingerprints and a table of pivot distances.

A fingerprint is 64 bits. Two texts are linked when their fingerprints differ in at most
``max_distance`` bits, and a group is everything reachable over links.

The Hamming distance of each fingerprint to fixed reference fingerprints (the pivots) is computed
once. By the triangle inequality two fingerprints within ``max_distance`` bits of each other differ
by no more than that in every one of these distances, so a pair with a larger coordinate difference
is discarded before its own distance is taken. Pivot distances are too alike to join on: pairs are
brought together by fingerprint parts that must have stayed equal, which misses none.

A part shared by very many fingerprints (a large family of edited copies) would give all pairs of
the family. Its members meet at midpoints instead: two fingerprints are within reach of each other
exactly if flipping a few bits of each gives the same value, and at most a few dozen fingerprints
can meet at one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.llm.components import connected_components
from corazon.llm.workspace import written

BITS = 64
HASH_SEED = 42
PIVOTS = 12
#: Fingerprints that may share parts and still be compared pair by pair; larger families use midpoints.
PAIRWISE_LIMIT = 32
#: Shingle hashes whose bits are counted at once, to bound the memory of very long texts.
BLOCK = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) word shingles of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split() if text else []  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashed, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([hashed(joined[a : b - 1], seed) for a, b in zip(starts, ends[size - 1 :])], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (a long holding the 64 bits) of every document, whole texts."""

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [_signed(fingerprint(text, shingle_words)) for text in batch["body"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(bits, dtype=np.int64)})

    body = docs.select("doc_id", F.col("text").cast("binary").alias("body"))
    return body.mapInPandas(mapped, "doc_id long, fingerprint long")


def _pivot_distances(bits: Column) -> list[Column]:
    references = np.random.default_rng(HASH_SEED).integers(-(1 << 63), 1 << 63, PIVOTS, dtype=np.int64)
    return [F.bit_count(bits.bitwiseXOR(F.lit(int(p)))).alias(f"pivot{i}") for i, p in enumerate(references)]


def _equal_parts(bits: Column, max_distance: int) -> Column:
    """Keys of which two fingerprints within ``max_distance`` bits share at least one.

    The bits are cut into ``max_distance + 2`` parts. Differing bits touch at most ``max_distance``
    of them, so two parts stay equal; each pair of parts is one key.
    """
    edges = np.linspace(0, BITS, max_distance + 3).astype(int)
    parts = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    keys = [F.struct(F.lit(n).alias("which"), bits.bitwiseAND(F.lit(_signed(a | b))).alias("part")) for n, (a, b) in enumerate(combinations(parts, 2))]
    return F.explode(F.array(*keys)).alias("key")


def _links_over_midpoints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links among ``distinct`` fingerprints that keep every group connected, without all pairs.

    Each fingerprint is sent to the values around it. Those that reach a value with the smaller half
    of the distance are within ``max_distance`` of all that reach it at all, so one of them takes
    the links of the rest.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = [(_signed(sum(1 << i for i in chosen)), n <= near) for n in range(far + 1) for chosen in combinations(range(BITS), n)]
    masks = F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(c).alias("close")) for m, c in flips]))
    around = distinct.select("fingerprint", masks.alias("flip"))
    met = around.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("midpoint")).agg(
        F.min(F.when(F.col("flip.close"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("members")
    )
    return met.where("a IS NOT NULL AND size(members) > 1").select("a", F.explode("members").alias("b")).where("a != b")


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_distance`` bits of each other."""
    keyed = distinct.select("fingerprint", _equal_parts(F.col("fingerprint"), max_distance))
    shared = written(keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "shared-parts")
    met = written(keyed.join(shared, "key"), "fingerprints-sharing-parts")
    few = met.where(F.col("members") <= PAIRWISE_LIMIT).select("key", "fingerprint", *_pivot_distances(F.col("fingerprint")))
    apart = F.greatest(*[F.abs(F.col(f"x.pivot{i}") - F.col(f"y.pivot{i}")) for i in range(PIVOTS)])
    a, b = F.col("x.fingerprint"), F.col("y.fingerprint")
    survivors = few.alias("x").join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (a < b) & (apart <= max_distance))
    pairs = survivors.where(F.bit_count(a.bitwiseXOR(b)) <= max_distance).select(a.alias("a"), b.alias("b"))
    crowded = met.where(F.col("members") > PAIRWISE_LIMIT).select("fingerprint").distinct()
    return pairs.unionByName(_links_over_midpoints(crowded, max_distance))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among all documents reachable over links, the
    document itself included. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.

    * A NULL text, an empty one and one of white space have fingerprint 0 and link like any other.
    * A text with fewer words than a shingle is hashed as one sequence.
    * A repeated row appears as often as it came in; an empty table gives an empty result.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(first.select("fingerprint"), max_distance))
    placed = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    placed = written(placed, "fingerprint-components")
    lowest = written(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-ids")
    named = written(placed.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept")).distinct()
    return docs.join(kept, docs["doc_id"] == F.col("__kept"), "left_semi")
