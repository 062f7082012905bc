"""Token totals by source, language and tokenizer version, kept current by signed changes.

Recounting a corpus after every change would read all of it again. Token counts add up, so a batch of
changes only needs its own texts: an inserted document counts plus, a deleted one minus, and a revised
one minus its old and plus its new version. Each batch is summed to a few rows and written under its
own batch id. Committing a batch again replaces these rows, so a repeated batch changes nothing. The
totals are the sum over all batches.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corazon.llm.byte_pairs import byte_pair_encoding, encode

GROUPS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


class RankFile:
    """A byte-pair tokenizer from a ``.tiktoken`` rank file, shipped to the executors as bytes."""

    def __init__(self, path: str, version: str):
        self.version = version
        with open(path, "rb") as file:
            self.lines = file.read()

    def __getstate__(self) -> dict:
        return {"version": self.version, "lines": self.lines}

    @cached_property
    def encoding(self):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.lines.splitlines())}
        return byte_pair_encoding(self.version, ranks)

    def count(self, text: str | None) -> int:
        return len(encode(self.encoding, text)) if text else 0


def batch_totals(changes: DataFrame, tokenizer: RankFile) -> DataFrame:
    """What a batch of changes adds to the totals, per source, language and tokenizer version.

    ``changes`` has ``before`` and ``after``, each a ``struct<source, lang, text>``. ``before`` is NULL for an
    inserted document, ``after`` for a deleted one. A NULL text has no tokens but counts as a
    document; NULL sources and languages form groups of their own.
    """
    shared = changes.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.count).astype("int64")

    images = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("doc")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("doc")))
    signed = changes.select(F.explode(images).alias("image")).where("image.doc IS NOT NULL").select("image.sign", "image.doc.*")
    counted = signed.select("source", "lang", F.lit(tokenizer.version).alias("tokenizer"), "sign", tokens("text").alias("tokens"))
    return counted.groupBy(*GROUPS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def commit_batch(changes: DataFrame, tokenizer: RankFile, root: str, batch: int) -> None:
    """Write a batch's totals under its id; committing the same id again replaces them."""
    batch_totals(changes, tokenizer).coalesce(1).write.mode("overwrite").parquet(f"{root}/tokenizer_version={tokenizer.version}/batch={batch}")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals over all committed batches: ``source, lang, tokenizer, documents, tokens``.

    Groups whose documents have all been deleted are left out. Before the first batch there are none.
    """
    try:
        rows = spark.read.schema(TOTALS).parquet(f"{root}/*/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], TOTALS)
    return rows.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 OR tokens != 0")
