"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text's letters are lower-cased and everything else becomes a word boundary. Its subwords are the
byte sequences of 2 to 4 bytes, boundaries included. Each is hashed to a row of an embedding table.
The average of these rows goes through a linear layer and a softmax. Averaging and the linear layer
commute, so prediction adds up one small class vector per subword.

The model is fitted by stochastic gradient descent in numpy on a bounded sample of labelled rows.
Part of the sample is held back to calibrate: a temperature makes the scores honest, and the
rejection threshold is the score that all but ``REJECTED_SHARE`` of the correct answers reach.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 13
SUBWORDS = (2, 3, 4)
EMBEDDING = 16
#: Labelled documents read per language to fit the model.
SAMPLE_PER_LANGUAGE = 800
#: Labelled documents read in all; with many languages each gets its share.
SAMPLE_ROWS = 8_000
#: What a language's share never falls below, so that every one is learned.
LEAST_PER_LANGUAGE = 20
REJECTED_SHARE = 0.002
#: Subword shares are tiny; while training they are multiplied by this to give gradients of ordinary size.
SCALE = np.float32(2 ** (BUCKET_BITS / 2))
#: Bytes of a text whose subwords are hashed at once, to bound the memory of very long texts.
BLOCK = 1 << 20

_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """Lower-cased words separated and enclosed by one space; empty if the text has no letter."""
    body = _OTHER.sub(" ", text.lower()).strip() if text else ""
    if not any(map(str.isalpha, body)):  # such as a fraction, which counts as part of a word
        return b""
    return f" {body} ".encode("utf-8", "replace")


def subword_shares(body: bytes) -> np.ndarray:
    """Share of each hash bucket among the subwords of a text."""
    counts = np.zeros(1 << BUCKET_BITS)
    for at in range(0, len(body), BLOCK):
        octets = np.frombuffer(body[at : at + BLOCK + max(SUBWORDS) - 1], dtype=np.uint8).astype(np.uint32)
        for size in SUBWORDS:
            room = min(len(octets) - size + 1, BLOCK)
            if room <= 0:
                continue
            code = np.full(room, size, dtype=np.uint32)
            for k in range(size):
                code = (code ^ octets[k : k + room]) * np.uint32(0x01000193)
            counts += np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    classes: np.ndarray  # per hash bucket its embedding times the linear layer
    bias: np.ndarray
    temperature: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score between 0 and 1, and whether the score is too low to be trusted."""
        body = letters(text)
        if not body or not self.languages:
            return UNDETERMINED, 0.0, True
        scores = _softmax((subword_shares(body) @ self.classes + self.bias) / self.temperature)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best]), bool(scores[best] < self.threshold)


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """About ``per_language`` documents of each language: their languages, and a row of subword shares each.

    Rows are drawn by a hash of their id, at a rate that follows from the language's row count, so
    the same rows are drawn whatever the partitioning. Whole texts are hashed on the executors;
    only the share vectors, of fixed size and compressed, come back.
    """
    labelled = docs.where("lang IS NOT NULL")
    found = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()  # one row per language
    if not found:
        return [], np.zeros((0, 1 << BUCKET_BITS), "<f2")
    per_language = min(per_language, max(SAMPLE_ROWS // len(found), LEAST_PER_LANGUAGE))
    rates = F.create_map(*[F.lit(x) for lang, count in found for x in (lang, min(1.0, per_language / count))])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("language sample")), 11) / float(1 << 53)
    drawn = labelled.where(draw < F.coalesce(rates[F.col("lang")], F.lit(0.0))).select("lang", "text", draw.alias("draw"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = [letters(text) for text in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "draw": batch["draw"], "shares": [zlib.compress((subword_shares(b) * SCALE).astype("<f2").tobytes(), 1) if b else None for b in bodies]})

    rows = drawn.mapInPandas(hashed, "lang string, draw double, shares binary").where("shares IS NOT NULL")
    rows = rows.orderBy("draw", "lang", "shares").limit(2 * per_language * len(found)).collect()
    shares = np.empty((len(rows), 1 << BUCKET_BITS), "<f2")
    for n, row in enumerate(rows):
        shares[n] = np.frombuffer(zlib.decompress(row["shares"]), "<f2")
    return [row["lang"] for row in rows], shares


def fit(labels: list[str], shares: np.ndarray, epochs: int = 60, rate: float = 0.5, batch: int = 32) -> LanguageModel:
    """Fit embeddings and linear layer by stochastic gradient descent with a fixed seed."""
    languages = tuple(sorted(set(labels)))
    buckets, count = 1 << BUCKET_BITS, len(languages)
    if not languages:
        return LanguageModel((), np.zeros((buckets, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    y = np.array([languages.index(lang) for lang in labels])
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[~held])) < count or not held.any():
        held = np.zeros(len(y), dtype=bool)
    rng = np.random.default_rng(0)
    table = rng.normal(0, 0.1, (buckets, EMBEDDING)).astype(np.float32)
    linear, bias = rng.normal(0, 0.1, (EMBEDDING, count)).astype(np.float32), np.zeros(count, np.float32)
    rows = np.flatnonzero(~held)
    for epoch in range(epochs):
        rng.shuffle(rows)
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(rows), batch):
            picked = rows[at : at + batch]
            x = shares[picked].astype(np.float32)
            hidden = x @ table
            error = _softmax(hidden @ linear + bias)
            error[np.arange(len(picked)), y[picked]] -= 1
            error /= len(picked)
            back = error @ linear.T
            linear -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            table -= step * (x.T @ back)
    checked = held if held.any() else ~held
    logits, truth = shares[checked] @ (table @ linear) + bias, y[checked]
    at_truth = np.arange(len(truth)), truth
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(_softmax(logits / t)[at_truth] + 1e-12).mean())
    right = _softmax(logits / temperature)[at_truth][logits.argmax(axis=1) == truth]
    threshold = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
    return LanguageModel(languages, (table @ linear * SCALE).astype(np.float32), bias, float(temperature), min(threshold, 0.5))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of labelled documents."""
    return fit(*labelled_sample(labelled, per_language))


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Column ``struct<lang, score, rejected>`` of a text column.

    A NULL text and one without a letter are ``und`` with score 0 and rejected. So is every text if the
    model learned from no labelled row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return predicted(docs[text])


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the documents whose language the model rejects."""
    return docs.where(~language_of(docs, model)["rejected"])
