"""Turns a table of raw documents into the shards of a training corpus.

The stages run in this order, each on everything the one before it kept. Every stage's result is
written as Parquet and read again, so a failure later on costs no finished stage.

1. ``language``: documents whose language can't be told go.
2. ``near_duplicates``: one document of each group of near copies stays.
3. ``decontamination``: documents that hold a passage of a benchmark item go.
4. ``mixing``: documents are repeated or left out so that the sources meet their target weights.
5. ``sharding``: documents get a shard and a slot along a Hilbert curve over their metadata.

An empty table passes through all stages. Documents need ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``, any but the first of which may be NULL; other columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corazon.llm import decontamination, language_id, mixing, sharding, simhash
from corazon.llm.workspace import written
from corazon.sources.tables import read_table

SHARDS = 8


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language_id.keep_identified(docs, language_id.train(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sharding.hilbert_shards(docs, SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
