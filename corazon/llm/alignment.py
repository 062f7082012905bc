"""Alignment of two tokenizers over a corpus: which tokens of one cover the bytes of which of the other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, both sequences can be
cut, which gives the smallest groups of tokens that cover equal bytes. Tokens of one group are linked.

Most groups hold one token of each side, with equal bytes. For these an array maps each id of the
first vocabulary to the id with the same bytes in the second, so a count needs the first id alone and
fits a vector as long as the vocabulary. Only the other pairs are counted by a shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.llm.byte_pairs import byte_pair_encoding, encode
from corazon.llm.workspace import written

#: Bits of a token id inside a pair of ids.
ID_BITS = 20
#: Characters of text aligned at once, to bound memory.
CHUNK = 2_000_000
#: Groups with more links than this are counted by distinct ids instead of link by link.
WIDE_GROUP = 4_096
#: Most pairs whose counts are broadcast.
FREQUENT_PAIRS = 400_000

ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<int>, same_links array<long>, other array<long>, other_links array<long>"
)


def _bytes_by_letter() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE vocabulary (JSON) and a SentencePiece model, shipped to the executors as bytes."""

    def __init__(self, byte_level_json: str, sentencepiece_model: str):
        with open(byte_level_json, "rb") as first, open(sentencepiece_model, "rb") as second:
            self.files = first.read(), second.read()

    def __getstate__(self) -> dict:
        return {"files": self.files}

    @cached_property
    def first_bytes(self) -> list[bytes]:
        """Bytes of every token of the first vocabulary, by id."""
        letters, content = _bytes_by_letter(), json.loads(self.files[0])
        tokens = {number: bytes(letters[c] for c in token) for token, number in content["model"]["vocab"].items() if all(c in letters for c in token)}
        tokens |= {token["id"]: token["content"].encode() for token in content["added_tokens"]}
        return [tokens.get(number, b"") for number in range(max(tokens) + 1)]

    @cached_property
    def second(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def second_bytes(self) -> list[bytes]:
        ids = range(self.second.get_piece_size())
        return [bytes([int(self.second.id_to_piece(n)[3:5], 16)]) if self.second.is_byte(n) else self.second.id_to_piece(n).replace("▁", " ").encode() for n in ids]

    @cached_property
    def encoding(self):
        """The first tokenizer. Its merges are numbered in the order in which they apply, so ids serve as ranks."""
        special = {token["id"] for token in json.loads(self.files[0])["added_tokens"]}
        return byte_pair_encoding("aligned", {token: number for number, token in enumerate(self.first_bytes) if number not in special})

    @cached_property
    def identity(self) -> np.ndarray:
        """Per id of the first vocabulary the id with the same bytes in the second, or -1.

        Where a byte has a piece and a byte token, the piece counts, as the tokenizer prefers it.
        """
        ids = sorted(range(len(self.second_bytes)), key=self.second.is_byte, reverse=True)
        ids = [n for n in ids if not (self.second.is_control(n) or self.second.is_unknown(n))]
        known = {self.second_bytes[n]: n for n in ids}
        return np.array([known.get(token, -1) for token in self.first_bytes], dtype=np.int64)

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(token) for token in side], dtype=np.int64) for side in (self.first_bytes, self.second_bytes))

    @cached_property
    def written_ids(self) -> list[bytes]:
        """Decimal ids followed by each separator: next token, other side, next group."""
        count = max(len(self.first_bytes), len(self.second_bytes))
        return [b"%d%c" % (n, mark) for mark in b",|;" for n in range(count)]

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of both tokenizers per text; None where either doesn't give back a space and the text."""
        found = []
        for text, pieces in zip(texts, self.second.encode(texts, num_threads=1)):
            body, ids = (" " + text).encode(), encode(self.encoding, " " + text)
            same = text and b"".join(map(self.second_bytes.__getitem__, pieces)) == body and self.encoding.decode_bytes(ids) == body
            found.append((np.array(ids, dtype=np.int64), np.array(pieces, dtype=np.int64)) if same else None)
        return found

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Figures of each text's alignment, and its distinct linked pairs with their number of links."""
        tokens = self.tokens(texts)
        kept = [n for n, found in enumerate(tokens) if found]
        figures = {name: np.zeros(len(texts), dtype=np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        figures |= {"groups_sha256": [""] * len(texts), "pairs": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "text": np.zeros(0, np.int64)}
        if not kept:
            return figures
        a, b = (np.concatenate([tokens[n][side] for n in kept]) for side in (0, 1))
        figures["n_a"][kept], figures["n_b"][kept] = ([len(tokens[n][side]) for n in kept] for side in (0, 1))
        # Texts cover as many bytes on either side, so one pass over their concatenation keeps them apart.
        a_end, b_end = self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum()
        at = np.searchsorted(b_end, a_end)
        a_last = b_end[at] == a_end
        b_last = np.zeros(len(b), dtype=bool)
        b_last[at[a_last]] = True
        a_group, b_group = a_last.cumsum() - a_last, b_last.cumsum() - b_last
        a_size, b_size = np.bincount(a_group), np.bincount(b_group)
        text = np.repeat(kept, figures["n_a"][kept])
        group_text, links = text[a_last], a_size * b_size
        figures["n_groups"] = np.bincount(group_text, minlength=len(texts))
        np.add.at(figures["n_links"], group_text, links)

        # The groups in writing: a token is followed by "|" or ";" where its side of the group ends.
        b_before, a_until = b_size.cumsum() - b_size, a_size.cumsum()
        parts = np.empty(len(a) + len(b), dtype=np.int64)
        marks = len(self.written_ids) // 3
        parts[np.arange(len(a)) + b_before[a_group]] = a + marks * a_last
        parts[np.arange(len(b)) + a_until[b_group]] = b + 2 * marks * b_last
        begin = 0
        for n in kept:
            end = begin + int(figures["n_a"][n] + figures["n_b"][n])
            line = b"".join(map(self.written_ids.__getitem__, parts[begin:end].tolist()))
            figures["groups_sha256"][n] = hashlib.sha256(line[:-1]).hexdigest()
            begin = end

        # Link every first token with each second one of its group.
        narrow = (links <= WIDE_GROUP)[a_group]
        times = np.where(narrow, b_size[a_group], 0)
        first = np.repeat(np.arange(len(a)), times)
        second = np.arange(len(first)) - np.repeat(times.cumsum() - times, times) + b_before[a_group[first]]
        keys, counts = np.unique((text[first] << 2 * ID_BITS) | (a[first] << ID_BITS) | b[second], return_counts=True)
        wide_keys, wide_counts = [keys], [counts]
        for group in np.flatnonzero(links > WIDE_GROUP):
            begin, start = a_until[group] - a_size[group], b_before[group]
            ids, often = np.unique(a[begin : begin + a_size[group]], return_counts=True)
            others, other_often = np.unique(b[start : start + b_size[group]], return_counts=True)
            wide_keys.append((((group_text[group] << ID_BITS) | ids[:, None]) << ID_BITS | others).ravel())
            wide_counts.append(np.outer(often, other_often).ravel())
        if len(wide_keys) > 1:
            keys, places = np.unique(np.concatenate(wide_keys), return_inverse=True)
            counts = np.zeros(len(keys), dtype=np.int64)
            np.add.at(counts, places, np.concatenate(wide_counts))
        figures |= {"pairs": keys & ((1 << 2 * ID_BITS) - 1), "links": counts, "text": keys >> 2 * ID_BITS}
        return figures


def _lists(values: np.ndarray, text: np.ndarray, texts: int, kind: pa.DataType) -> pa.ListArray:
    """Values grouped by the text they belong to; they come in text order."""
    offsets = np.concatenate([[0], np.bincount(text, minlength=texts).cumsum()])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``CHUNK`` characters together, with the place of the first."""
    begin, size = 0, 0
    for n, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK or n + 1 == len(texts):
            yield begin, [t or "" for t in texts[begin : n + 1]]
            begin, size = n + 1, 0


def aligned_texts(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """``doc_id``, the figures of its text's alignment and its linked pairs, those of equal bytes apart."""
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, {ALIGNED}"
    names = [field.split()[0] for field in schema.split(", ")]
    shared = docs.sparkSession.sparkContext.broadcast(pair)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared.value
        for batch in batches:
            for begin, texts in _chunks(batch["text"].to_pylist()):
                found = pair.align(texts)
                a, b = found["pairs"] >> ID_BITS, found["pairs"] & ((1 << ID_BITS) - 1)
                same = pair.identity[a] == b
                columns = [batch["doc_id"].slice(begin, len(texts)), *(pa.array(found[name]) for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256"))]
                for which, values, kind in ((same, a, pa.int32()), (~same, found["pairs"], pa.int64())):
                    columns += [_lists(x[which], found["text"][which], len(texts), k) for x, k in ((values, kind), (found["links"], pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def _same_counts(aligned: DataFrame, ids: int) -> np.ndarray:
    """In how many texts each first id is linked to the second id of equal bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(ids, dtype=np.int64)
        for batch in batches:
            texts += np.bincount(batch["same"].flatten().to_numpy(), minlength=ids)
        found = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(texts[found])], ["a", "texts"])

    vector = np.zeros(ids, dtype=np.int64)
    for a, texts in aligned.select("same").mapInArrow(counted, "a long, texts long").groupBy("a").agg(F.sum("texts")).collect():
        vector[a] = texts
    return vector


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs occur in that many texts."""
    sizes = dict(counts.groupBy(F.floor(F.log2("texts")).cast("int").alias("power")).count().collect())
    power, total = 63, 0
    while power > 0 and total + sizes.get(power - 1, 0) <= most:
        power -= 1
        total += sizes.get(power, 0)
    return 1 << power


def _same_sums(aligned: DataFrame, same: np.ndarray, best: np.ndarray) -> DataFrame:
    """Per row the sums over its links between ids of equal bytes, looked up in the count vectors."""
    shared = aligned.sparkSession.sparkContext.broadcast((same, same == best))
    plain = ["__row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in aligned.select(*plain).dtypes) + ", same_sum long, same_best long"

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, links = (batch[name].flatten().to_numpy() for name in ("same", "same_links"))
            ends = batch["same"].offsets.to_numpy() - batch["same"].offsets[0].as_py()
            sums = [np.diff(np.concatenate([[0], (links * vector[ids]).cumsum()])[ends]) for vector in shared.value]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in plain), *map(pa.array, sums)], [*plain, "same_sum", "same_best"])

    return aligned.select(*plain, "same", "same_links").mapInArrow(summed, schema)


def token_alignment(docs: DataFrame, pair: TokenizerPair, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the two tokenizers align on every row of ``docs`` (``doc_id``, ``text``): one row each, with

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of either side, groups and links of the text;
    * ``count_sum``: over its links, the number of texts in the corpus that link the same two ids;
    * ``n_best``: links to a partner that the first id has in more texts than any other, ties included;
    * ``groups_sha256``: SHA-256 of the groups, written ``a1,a2|b1;a3|b2``.

    Text is encoded with a space in front. A NULL or empty text has no tokens, nor has one that a
    tokenizer can't give back exactly: its figures are 0 and its digest is empty. Repeated rows count
    each time. Columns other than ``doc_id`` and ``text`` are ignored.

    Links between ids of equal bytes never leave their row: a vector of counts is looked up instead. Of the
    others, up to ``frequent_pairs`` counts are broadcast, those of the most frequent pairs. The rest
    are joined by a shuffle, in which no pair is frequent.
    """
    aligned = written(aligned_texts(docs, pair).withColumn("__row", F.monotonically_increasing_id()), "aligned-texts")
    same = _same_counts(aligned, len(pair.first_bytes))
    pairs = aligned.select(F.explode("other").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    counts = written(pairs.withColumn("a", F.shiftright("pair", ID_BITS)), "pair-counts")
    best = same.copy()
    for a, texts in counts.groupBy("a").agg(F.max("texts")).collect():
        best[a] = max(best[a], texts)
    tops = docs.sparkSession.createDataFrame(pd.DataFrame({"a": np.arange(len(best)), "top": best}))
    counts = written(counts.join(F.broadcast(tops), "a").select("pair", "texts", (F.col("texts") == F.col("top")).alias("best")), "ranked-pairs")
    least = _frequent_from(counts, frequent_pairs)
    frequent, rare = F.broadcast(counts.where(F.col("texts") >= least)), counts.where(F.col("texts") < least)
    links = aligned.select("__row", F.inline(F.arrays_zip(F.col("other").alias("pair"), F.col("other_links").alias("links"))))
    found = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(rare, "pair"))
    sums = found.groupBy("__row").agg(F.sum(F.col("links") * F.col("texts")).alias("other_sum"), F.sum(F.when(F.col("best"), F.col("links"))).alias("other_best"))

    def both(name: str) -> Column:
        return (F.col(f"same_{name}") + F.coalesce(f"other_{name}", F.lit(0))).cast("long")

    return _same_sums(aligned, same, best).join(sums, "__row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", both("best").alias("n_best"), both("sum").alias("count_sum"), "groups_sha256"
    )
