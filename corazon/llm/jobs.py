"""The corpus operators applied to the tables of a data folder, one function per job.

Each takes ``(spark, data_dir)`` and reads ``documents``, ``pages``, ``conversations`` or ``benchmark``
whole. The digest columns here let results be compared without moving texts around.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corazon.llm import alignment, chat, decontamination, exact_dedup, language_id, mixing, personal_data, sharding, simhash, substring_dedup, warc
from corazon.llm.workspace import fresh_folder
from corazon.sources.tables import read_table

SHARDS = 8


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its SimHash fingerprint in hex."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontamination.benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document along a Hilbert curve over its metadata, equally many in each."""
    text = F.col("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        *sharding.DIMENSIONS,
    )
    placed = sharding.hilbert_shards(docs, SHARDS, then=("text_crc32", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_id.language_of(docs, language_id.train(docs.where(~held_out)))
    placed = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return placed.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    plan = mixing.mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation at its full length, as one text with role markers."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC archives, made seekable, and read back through their index."""
    folder = fresh_folder(spark, "warc")
    warc.write_monolithic(warc.page_records(read_table(spark, data_dir, "pages")), f"{folder}/monolithic")
    warc.normalise(spark, f"{folder}/monolithic", f"{folder}/seekable")

    def number(name: str) -> Column:
        return F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return warc.read_records(spark, f"{folder}/seekable").select(
        number("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", number("refers_to")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words belong to passages of an earlier one, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of its equal texts every document is kept as."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer align on every document.

    Their files lie in ``tokenizer_dir``, or else in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pair = alignment.TokenizerPair(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return alignment.token_alignment(read_table(spark, data_dir, "documents"), pair)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and the words next to it that would give it away."""
    found = personal_data.personal_spans(read_table(spark, data_dir, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    plain = F.filter("spans", lambda s: s["kind"] != personal_data.TERM_KIND)
    counts = [number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(places(plain).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
