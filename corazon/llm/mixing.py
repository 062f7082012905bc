"""Mixing document sources to target weights by repeating and subsampling documents.

Each source's word total is set against its target. Their ratio is the source's rate: every
document is emitted ``floor(rate)`` times, plus one more copy with a probability equal to the
fraction. Whether that copy is made depends only on a hash of the document's id and a seed, so
reruns agree and lost tasks can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.llm.workspace import ranked, written
from corazon.operators import bounded_broadcast

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Seeds tried per source; the one whose draw comes closest to the target is used.
SEEDS = 32
#: Documents up to which a source tries ``MORE_SEEDS`` further ones, as few documents seldom add up well.
FEW_DOCUMENTS = 200
MORE_SEEDS = 480


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Word targets per source from ``source, source_size``: ``source, source_size, target``.

    Sources in code point order, NULL last, take the weights in turn and share the total size. No
    target exceeds ``max_repeats`` times its source; what is cut off is shared again by weight
    among the rest until none is above. All targets then have the form ``min(cap, level * weight)``,
    so each pass only needs two sums.
    """
    placed, _ = ranked(sizes, F.col("source").asc_nulls_last(), label="sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("__rank") % len(weights) + 1).cast("int"))
    placed = written(placed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(max_repeats)).alias("cap")), "source-weights")
    total = float(placed.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        free = F.col("cap") > level * F.col("weight")
        used, open_weight = placed.agg(F.sum(F.when(~free, F.col("cap"))), F.sum(F.when(free, F.col("weight")))).first()
        raised = (total - (used or 0.0)) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return placed.select("source", "source_size", F.least("cap", F.lit(level) * F.col("weight")).alias("target"))


def _draw(seed: Column) -> Column:
    """A number in [0, 1) fixed by a document's id and the seed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / float(1 << 53)


def _copies(rate: Column, seed: Column) -> Column:
    """How often a document is emitted at its source's rate."""
    return F.floor(rate) + (_draw(seed) < rate - F.floor(rate)).cast("long")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source of ``doc_id, source, size``: ``source, source_size, target, rate, seed``.

    One draw for a source with a few very long documents can miss its target by far. So the totals
    of several seeds are summed in one pass, and each source takes the seed that comes closest.
    """
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = written(targets.withColumn("rate", rate), "source-rates")
    drawn = _by_source(sizes, rates).groupBy("source").agg(
        *[F.sum(F.col("size") * _copies(F.col("rate"), F.lit(n))).alias(f"taken{n}") for n in range(SEEDS)], F.first("target").alias("target"), F.count("*").alias("documents")
    )
    misses = F.array(*[F.struct(F.abs(F.col(f"taken{n}") - F.col("target")).alias("miss"), F.lit(n).alias("seed")) for n in range(SEEDS)])
    drawn = written(drawn.select("source", "documents", F.array_min(misses).alias("best")), "source-seeds")
    few = drawn.where(F.col("documents") <= FEW_DOCUMENTS).select("source").join(rates.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    tried = _by_source(sizes, few).withColumn("seed", F.explode(F.sequence(F.lit(SEEDS), F.lit(SEEDS + MORE_SEEDS - 1))))
    taken = tried.groupBy("source", "seed").agg(F.sum(F.col("size") * _copies(F.col("rate"), F.col("seed"))).alias("taken"), F.first("target").alias("target"))
    more = taken.select("source", F.struct(F.abs(F.col("taken") - F.col("target")).alias("miss"), "seed").alias("best"))
    seeds = drawn.select("source", "best").unionByName(more).groupBy(F.col("source").alias("name")).agg(F.min("best")["seed"].alias("seed"))
    seeds = written(seeds, "best-seeds")
    return written(rates.join(seeds, F.col("source").eqNullSafe(F.col("name"))).drop("name"), "source-draws")


def _by_source(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Documents with their source's figures; a table of ordinary length is broadcast."""
    named = rates.withColumnRenamed("source", "__source")
    return docs.join(bounded_broadcast(named, named.count()), docs["source"].eqNullSafe(F.col("__source"))).drop("__source")


def document_sizes(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    A NULL source is a source of its own; a text without words has size 0 and may be taken or not
    without effect on the totals. An empty table gives an empty plan.
    """
    sizes = document_sizes(docs)
    placed = _by_source(sizes, source_rates(sizes, weights, max_repeats))
    return placed.select("doc_id", "size", "source_size", "target", _copies(F.col("rate"), F.col("seed")).alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its source's rate asks."""
    rates = source_rates(document_sizes(docs), weights, max_repeats)
    figures = rates.select("source", F.struct("rate", "seed").alias("__figures"))
    copies = _copies(F.col("__figures.rate"), F.col("__figures.seed")).cast("int")
    repeated = _by_source(docs, figures).withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies)))
    return repeated.select(*[repeated[c] for c in docs.columns])
