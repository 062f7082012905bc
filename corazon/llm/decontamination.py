"""Benchmark decontamination that sees through substituted words.

A seed is a mask over consecutive word positions: some count, the others are ignored. If a copied
test passage has words replaced, a mask whose ignored positions fall on them still gives the same
hash. Training positions whose hash occurs among the test items are hits. Around each hit the item is
laid beside the document, and the best matching stretch is kept if it is long enough and at least
``MIN_SHARE`` of its words agree.

The test items are looked up from memory, in blocks of bounded size. Each block is held against all
documents without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SHARE = 0.8
MIN_WORDS = 10
#: Word positions that count in each seed. Any two words of ten can change, and one mask still fits.
MASKS = ((0, 1, 2, 5, 6), (0, 1, 3, 4, 8), (0, 2, 3, 6, 7), (0, 1, 4, 5, 7), (0, 1, 3, 6, 7))
#: The same for items of fewer than ``MIN_WORDS`` words, of which one can change.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
#: Items below this many words are found only where they fill a whole line, as ordinary text has such phrases.
PHRASE_WORDS = 4
#: Seed hits laid out at once.
HITS_AT_ONCE = 1 << 20
#: UTF-8 bytes of test items held in memory at once, beyond the last item of a block.
BLOCK_BYTES = 8 << 20

_WORD = re.compile(r"[^\W_]+")
#: Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits; in scripts without spaces every character is a word."""
    if not text:
        return []
    text = text.lower()
    return _WORD.findall(text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text))


def best_stretch(equal: np.ndarray, least: int = 1, min_share: float = MIN_SHARE) -> tuple[int, int]:
    """Start and end of the stretch with the most agreeing words, of ``least`` words or more.

    At least ``min_share`` of its words agree. Agreeing words score ``1 - min_share``, others
    ``-min_share``: exactly the stretches of a high enough share have a score of at least zero. A stretch
    begins and ends with agreeing words unless it would then be too short. ``(0, 0)`` if there is none.
    """
    score = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - min_share, -min_share))])
    agreed = np.concatenate([[0], np.cumsum(equal)])
    best = (0, 0, 0)
    for start in np.flatnonzero(equal):
        ends = np.flatnonzero(score[start + 1 :] >= score[start] - 1e-9)
        if len(ends):
            end = start + 1 + int(ends[-1])
            while not equal[end - 1]:
                end -= 1
            if end - start >= least:
                best = max(best, (int(agreed[end] - agreed[start]), -int(start), int(end)))
    if len(equal) >= least:
        counts = agreed[least:] - agreed[:-least]
        start = int(np.argmax(2 * counts + equal[: len(counts)]))
        if counts[start] > best[0] and counts[start] >= min_share * least - 1e-9:
            return start, start + least
    return -best[1], best[2]


class BenchmarkIndex:
    """The seed hashes of a block of test items, and the items to verify hits against."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.ids = [item for item, _ in items]
        texts = [words_of(text) for _, text in items]
        #: Items of few words by their words.
        self.phrases: dict[tuple[str, ...], list[int]] = {}
        for item, words in zip(self.ids, texts):
            if 0 < len(words) < PHRASE_WORDS:
                self.phrases.setdefault(tuple(words), []).append(item)
        self.vocabulary = {word: n for n, word in enumerate(sorted({w for words in texts for w in words}), 1)}
        self.texts = [self._numbers(words) for words in texts]
        kinds = [len(words) < MIN_WORDS for words in self.texts]
        #: Whether there are items to find by ``MASKS`` (False) and by ``SHORT_MASKS`` (True).
        self.kinds = sorted(set(kinds))
        found = [(seed, n, at) for n, words in enumerate(self.texts) for seeds, starts in self._seeds(words, kinds[n]) for seed, at in zip(seeds, starts)]
        found.sort()
        self.seeds = np.array([f[0] for f in found], dtype=np.uint64)
        self.places = np.array([f[1:] for f in found], dtype=np.int64).reshape(-1, 2)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Words as numbers; 0 for a word that no test item has."""
        known = self.vocabulary.get
        return np.fromiter((known(w, 0) for w in words), dtype=np.int64, count=len(words))

    @staticmethod
    def _seeds(words: np.ndarray, short: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per mask, the hashes and positions where all counted words are known."""
        for n, mask in enumerate(SHORT_MASKS, len(MASKS)) if short else enumerate(MASKS):
            room = len(words) - mask[-1]
            if room <= 0:
                continue
            starts = np.flatnonzero(np.logical_and.reduce([words[k : k + room] > 0 for k in mask]))
            seeds = np.full(len(starts), n + 1, dtype=np.uint64)
            for k in mask:
                seeds = (seeds ^ words[starts + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                seeds ^= seeds >> np.uint64(29)
            yield seeds, starts

    def overlaps(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item_id, first word, words, agreeing words)`` for every test item found in a text."""
        words = self._numbers(words_of(text))
        best: dict[int, tuple[int, int, int]] = {}
        stretches: dict[bytes, tuple[int, int]] = {}  # repeated words give the same comparison again and again
        for item, offset in self._diagonals(words):
            own = self.texts[item]
            first, last = max(0, -offset), min(len(own), len(words) - offset)
            equal, least = own[first:last] == words[first + offset : last + offset], min(MIN_WORDS, len(own))
            if equal.sum() < least * MIN_SHARE:
                continue
            pattern = equal.tobytes()
            if pattern not in stretches:
                stretches[pattern] = best_stretch(equal, least)
            start, end = stretches[pattern]
            if end > start:
                best[item] = max(best.get(item, (0, 0, 0)), (int(equal[start:end].sum()), -(first + offset + start), end - start))
        found = [(self.ids[item], -at, size, agreed) for item, (agreed, at, size) in sorted(best.items())]
        return found + self._whole_lines(text) if self.phrases and text else found

    def _diagonals(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each item that shares a seed with a text, and how far it is shifted against it, once."""
        found = []  # item and shift as one number
        for seeds, starts in (found for short in self.kinds for found in self._seeds(words, short)):
            low, high = np.searchsorted(self.seeds, seeds, "left"), np.searchsorted(self.seeds, seeds, "right")
            hits = np.flatnonzero(high > low)
            if not len(hits):
                continue
            times = (high - low)[hits]
            for part in np.split(hits, np.flatnonzero(np.diff(times.cumsum() // HITS_AT_ONCE)) + 1):
                times = (high - low)[part]  # the same hash may stand at several places of the items
                places = self.places[np.arange(times.sum()) + np.repeat(low[part] - times.cumsum() + times, times)]
                if len(places):
                    found.append(np.unique((places[:, 0] << 40) + np.repeat(starts[part], times) - places[:, 1] + (1 << 39)))
        if found:
            for both in np.unique(np.concatenate(found)).tolist():
                yield both >> 40, (both & ((1 << 40) - 1)) - (1 << 39)

    def _whole_lines(self, text: str) -> list[tuple[int, int, int, int]]:
        """Items of few words that are all there is on a line, each at its first such line."""
        found, at = {}, 0
        for line in text.split("\n"):
            words = words_of(line)
            for item in self.phrases.get(tuple(words), ()):
                found.setdefault(item, (item, at, len(words), len(words)))
            at += len(words)
        return sorted(found.values())


def benchmark_blocks(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over all test items, each over items of about ``BLOCK_BYTES`` at most."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        block.append((item, text))
        size += len((text or "").encode())
        if size >= BLOCK_BYTES:
            yield BenchmarkIndex(block)
            block, size = [], 0
    if block:
        yield BenchmarkIndex(block)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, words, agreeing_words``: a row per document and test item in it.

    Words are lower-cased runs of letters and digits; in scripts without spaces every character is a
    word. An overlap has at least ``MIN_WORDS`` words (all of a shorter item) of which ``MIN_SHARE`` agree.
    Items of fewer than four words are reported only where they are a whole line: ordinary text has such
    phrases without having copied them. NULL and empty texts have no overlaps. Clean documents have no row.
    """
    schema = "doc_id long, item_id long, first_word long, words long, agreeing_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def searched(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"]) for hit in shared.value.overlaps(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "words", "agreeing_words"])

        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(searched, schema))
    return found


def _is_clean(shared: Broadcast):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: not shared.value.overlaps(text)).astype(bool)

    return clean


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of a test item."""
    for index in benchmark_blocks(benchmark):
        docs = docs.where(_is_clean(docs.sparkSession.sparkContext.broadcast(index))("text"))
    return docs
