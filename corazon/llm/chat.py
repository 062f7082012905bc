"""Chat formatting of logged conversations, each kept once at its full length.

Chat services log a conversation again after every turn, so a log holds many snapshots that are
prefixes of a later one. A running hash over the turns gives every prefix of every conversation a
fingerprint. A conversation whose whole fingerprint is a proper prefix of another is a snapshot and
is dropped by an anti-join; the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corazon.llm.workspace import written

OPENING, CLOSING = "<|im_start|>", "<|im_end|>"


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """Per turn: its place in the conversation and two 64-bit hashes of all turns up to it.

    A turn's hash covers place, role and text, so combining the turns by XOR keeps their order.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "body")
    body = F.sha2(F.coalesce(F.concat(F.lit("t"), "text"), F.lit("")).cast("binary"), 256)
    placed = turns.select("conv_id", "turn", "role", body.alias("body")).withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    role = F.coalesce(F.concat(F.lit("r"), "role"), F.lit(""))  # NULL is rendered unlike an empty role
    one = F.xxhash64(F.lit(1), "place", role, "body")
    two = F.xxhash64(F.lit(2), "body", role, "place")
    return placed.select("conv_id", "place", F.bit_xor(one).over(so_far).alias("one"), F.bit_xor(two).over(so_far).alias("two"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` of the conversations that no longer one begins with.

    Of identical conversations the one with the smallest ``conv_id`` stays.
    """
    prefixes = written(prefix_hashes(conversations), "turn-prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "one", "two")).alias("whole")).select("conv_id", "whole.*")
    whole = written(lengths, "whole-conversations").select("conv_id", F.col("place").alias("turns"), "one", "two")
    distinct = written(whole.groupBy("turns", "one", "two").agg(F.min("conv_id").alias("conv_id")), "distinct-conversations")
    last = whole.select("conv_id", F.col("turns").alias("place"), F.lit(True).alias("last"))
    inner = prefixes.join(last, ["conv_id", "place"], "left").where("last IS NULL").select(F.col("place").alias("turns"), "one", "two").distinct()
    return distinct.join(inner, ["turns", "one", "two"], "left_anti").select("conv_id", "turns")


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns, chat``: every maximal conversation as one text with role markers.

    * Turns go by number, NULL last, then role and text. Exactly repeated rows count once; two
      different texts under one number both stay.
    * A NULL role is written ``unknown``, a NULL text as an empty turn.
    * Marker openings inside a text get a backslash (``<|`` becomes ``<\\|``), so nobody can forge
      a turn; taking one backslash away restores the text.
    * A turn with a NULL ``conv_id`` can't be told to belong to any other: each becomes a chat of one turn
      with a NULL ``conv_id``. It is no snapshot of a conversation, nor is a conversation one of it.
    * A conversation must fit one row, as its rendering is one value.
    """
    stray = conversations.where("conv_id IS NULL").select("conv_id", "turn", "role", "text").distinct()
    conversations = conversations.where("conv_id IS NOT NULL")
    kept = maximal_conversations(conversations)
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<(\\*)\|", r"<\\$1|")
    line = F.concat(F.lit(OPENING), F.coalesce("role", F.lit("unknown")), F.lit("\n"), said, F.lit(CLOSING + "\n"))
    digest = F.sha2(F.coalesce(F.concat(F.lit("t"), "text"), F.lit("")).cast("binary"), 256)
    key = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", digest.alias("body"), line.alias("line"))
    turns = conversations.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    grouped = turns.groupBy("conv_id").agg(F.first("turns").alias("turns"), F.array_sort(F.collect_list(key)).alias("lines"))
    chats = grouped.select("conv_id", "turns", F.array_join("lines.line", "").alias("chat"))
    return chats.unionByName(stray.select("conv_id", F.lit(1).alias("turns"), line.alias("chat")))
