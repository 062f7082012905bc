"""Removal of passages that already occur in an earlier document: seed and extend.

Winnowing picks anchors: in every window of ``min_words`` consecutive words, the short word
sequence with the smallest hash. Equal windows pick the same anchor, so documents that share a
passage of that length share an anchor, and a join on anchors finds them while only a few percent
of all positions are shuffled.

Neighbouring windows with one anchor form a run. From a shared anchor the match is extended both
ways over its run:

* Occurrences whose whole runs agree are settled by the smallest ``doc_id`` among them.
* Where runs with one anchor differ (at the ends of a repeated passage, near an edited word) their
  windows are compared one by one. One document per distinct run stands for all that share it, so a
  passage in very many documents is never paired with itself.

Windows that were found earlier join into maximal repeats, whose words are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.llm.workspace import written

MIN_WORDS = 50
ANCHOR_WORDS = 8

_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95))
_INVERSES = tuple(np.uint64(pow(int(b), -1, 1 << 64)) for b in _BASES)


class SequenceHashes:
    """Hashes of any word sequence of one text, by differences of running sums modulo ``2 ** 64``."""

    def __init__(self, words: list[bytes]):
        values = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
        self.sums, self.powers = [], []
        for base, inverse in zip(_BASES, _INVERSES):
            steps = np.full(len(words) + 1, inverse, dtype=np.uint64)
            steps[0] = 1
            down = np.multiply.accumulate(steps)
            steps[1:] = base
            self.powers.append(np.multiply.accumulate(steps))
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * down[:-1], dtype=np.uint64)]))

    def of(self, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
        """Hash of the words from each start up to its end; equal sequences hash alike anywhere."""
        mixed = (self.sums[which][ends] - self.sums[which][starts]) * self.powers[which][starts]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _BASES[1 - which]
        return mixed ^ (mixed >> np.uint64(29))


def anchor_runs(words: list[bytes], min_words: int) -> tuple[SequenceHashes, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text, and per run of windows with one anchor: first window, last window, anchor hash."""
    hashes = SequenceHashes(words)
    width = min(ANCHOR_WORDS, min_words)
    starts = np.arange(len(words) - width + 1)
    seeds = hashes.of(starts, starts + width, 0)
    windows = np.lib.stride_tricks.sliding_window_view(seeds, min_words - width + 1)
    anchors = windows.argmin(axis=1) + np.arange(len(windows))
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.concatenate([first[1:], [len(anchors)]]) - 1
    return hashes, first, last, seeds[anchors[first]]


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    """All runs of all documents: ``anchor``, two hashes of the run's words, document and place."""
    columns = ["anchor", "run1", "run2", "doc_id", "first", "last"]

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, text in zip(batch["doc_id"], batch["body"]):
                words = text.split() if text else []
                if len(words) < min_words:
                    continue
                hashes, first, last, anchor = anchor_runs(words, min_words)
                run = [hashes.of(first, last + min_words, n).view(np.int64) for n in (0, 1)]
                parts.append((anchor.view(np.int64), *run, np.full(len(first), doc), first.astype(np.int32), last.astype(np.int32)))
            if parts:
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))

    body = docs.select("doc_id", F.col("text").cast("binary").alias("body"))
    return body.mapInPandas(mapped, "anchor long, run1 long, run2 long, doc_id long, first int, last int")


def _windows(docs: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """Every window of the given runs with two hashes of its words: ``one, two, doc_id, at``."""

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, text, spans in zip(batch["doc_id"], batch["body"], batch["spans"]):
                hashes = SequenceHashes(text.split())
                at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
                parts.append((*(hashes.of(at, at + min_words, n).view(np.int64) for n in (0, 1)), np.full(len(at), doc), at.astype(np.int32)))
            if parts:
                yield pd.DataFrame(dict(zip(["one", "two", "doc_id", "at"], map(np.concatenate, zip(*parts)))))

    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    body = docs.select("doc_id", F.col("text").cast("binary").alias("body")).join(wanted, "doc_id")
    return body.mapInPandas(mapped, "one long, two long, doc_id long, at int")


def repeated_windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, first, last``: ranges of window starts whose words also start in an earlier document.

    A window is ``min_words`` consecutive words; earlier means a smaller ``doc_id``.
    """
    runs = written(_runs(docs, min_words), "anchor-runs")
    # Each aggregate is written before it is joined: only joins of two plain inputs can split a hot anchor.
    seeds = written(runs.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor"), "shared-anchors")
    shared = written(runs.join(seeds, "anchor", "left_semi"), "shared-anchor-runs")
    run = ["anchor", "run1", "run2"]
    kinds = written(shared.groupBy(*run).agg(F.min("doc_id").alias("earliest")), "distinct-runs")
    differing = written(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor-kinds")
    kinds = written(kinds.join(differing, "anchor"), "run-kinds")
    placed = written(shared.join(kinds, run).select("doc_id", "first", "last", "earliest", "kinds"), "placed-runs")
    whole = placed.where("doc_id > earliest").select("doc_id", "first", "last")
    windows = written(_windows(docs, placed.where("doc_id = earliest AND kinds > 1"), min_words), "edge-windows")
    origins = written(windows.groupBy("one", "two").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"), "window-origins")
    single = windows.join(origins, ["one", "two"]).where("doc_id > low").select("doc_id", F.col("at").alias("first"), F.col("at").alias("last"))
    return whole.unionByName(single)


def covered(count: int, ranges, min_words: int) -> np.ndarray:
    """Which of ``count`` words lie in a window that starts in one of the ranges."""
    change = np.zeros(count + 1, dtype=np.int64)
    for r in ranges:
        change[r["first"]] += 1
        change[r["last"] + min_words] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, text, spans`` for every row of ``docs``.

    ``text`` is what is left, words joined by one space; ``spans`` are the removed maximal repeats
    as first word and word count. Words are runs of characters other than ASCII white space. The
    earliest document with a passage keeps it, also where it holds the passage twice. NULL and
    empty texts have no words. Whether a window is a repeat is judged on the input, not on what is
    left of it. ``doc_id`` must be unique; other columns are ignored.
    """
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, text string, spans array<struct<first: long, words: long>>"

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, ranges in zip(batch["doc_id"], batch["body"], batch["ranges"]):
                words, spans = text.split() if text else [], []
                kept = words
                if ranges is not None:
                    gone = covered(len(words), ranges, min_words)
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    spans = [{"first": int(a), "words": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]
                    kept = [w for w, g in zip(words, gone) if not g]
                left = b" ".join(kept)
                rows.append((doc, len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode("utf-8", "replace"), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "text", "spans"])

    ranges = repeated_windows(docs, min_words).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    body = docs.select("doc_id", F.col("text").cast("binary").alias("body"))
    return body.join(ranges, "doc_id", "left").mapInPandas(cleaned, schema)
