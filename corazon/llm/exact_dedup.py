"""Exact duplicate removal that keeps very frequent texts out of the shuffle.

Texts are compared by the SHA-256 of what is left after deleting ASCII white space. A Misra-Gries
pass (Spark's ``freqItems``) names every digest that may hold more than ``support`` of the rows. It
returns at most ``1 / support`` digests, some of them not frequent at all, so their group sizes and
winners are counted exactly, with partial sums on the map side. That small table is broadcast and
settles the frequent texts where they lie. All other digests have bounded groups and take an
ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.llm.workspace import written

SPACES = r"[\x20\x09-\x0D]+"
SUPPORT = 0.001


def digest(text: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a text without its ASCII white space; NULL counts as empty."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.sha2(F.regexp_replace(body, SPACES, "").cast("binary"), 256)


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest the row that stays (most code points, then smallest id) and the group's size."""
    best = F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id"))
    return rows.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))


def duplicate_groups(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Of equal texts the row with the most code points in its original text stays, then the one with
    the smallest ``doc_id``. Empty, blank and NULL texts are equal to each other. A repeated row
    counts as often as it comes. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    length = F.coalesce(F.char_length("text"), F.lit(0)).alias("length")
    rows = written(docs.select("doc_id", F.unhex(digest("text")).alias("digest"), length), "digests")
    candidates = rows.select(F.hex("digest").alias("digest")).freqItems(["digest"], support)
    candidates = candidates.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))
    candidates = F.broadcast(written(candidates, "frequent-digests"))
    frequent = F.broadcast(written(_winners(rows.join(candidates, "digest", "left_semi")), "frequent-winners"))
    rest = rows.join(candidates, "digest", "left_anti")
    settled = rows.join(frequent, "digest").unionByName(rest.join(_winners(rest), "digest").select("digest", "doc_id", "length", "keep_id", "group_size"))
    return settled.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
