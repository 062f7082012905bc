"""Removal of personal data, and of the words around it that would give it away.

Addresses and numbers are found by their form. Hiding them is not enough where a word keeps standing
next to one of them, such as the owner's name: who reads the word then knows the number.

How much a word gives away is estimated from the whole corpus. The information of an entity is
``-log p(e)``, where ``p(e)`` is the chance that a random place lies near it. A word next to it
lowers that to ``-log p(e | word)``. The share of the information that the word reveals, between 0 and 1,
is its disclosure. A word above the threshold is shortened to its first half, if that half alone, which other
words share, stays below the threshold. Otherwise it is removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.llm.workspace import written
from corazon.operators import bounded_broadcast

KINDS = ("email", "ip", "card", "phone")
TERM_KIND = "term"
#: Characters before and after an entity in which words count as standing next to it.
REACH = 60
#: Different surroundings in which a word must stand next to an entity before it can be judged.
EVIDENCE = 5
DISCLOSURE = 0.8
#: Runs of ASCII letters and digits and of everything beyond ASCII, alike in Python and in Spark.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that starts no address is passed over as a whole, so long runs cost linear time.
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(TERM)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from their ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Personal data found by form as ``(kind, start, end)``, by kind and then by place.

    Matches of one kind don't overlap. A candidate that fails its check (parts up to 255, 16 to 19 digits
    with a valid Luhn digit, 8 to 15 digits) is dropped; no shorter one is tried in its place.
    """
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places that spans cover, as ascending spans that don't touch."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def surroundings(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """Per entity the whole terms within reach that belong to no entity, and a hash of them."""
    covered, result = merged([(start, end) for _, start, end in found]), []
    begins = [start for start, _ in covered]
    for kind, start, end in found:
        low, high = max(0, start - REACH), min(len(text), end + REACH)
        terms = []
        for m in _TERM.finditer(text, low, high):
            cut = (m.start() == low > 0 and _TERM.match(text[low - 1])) or (m.end() == high < len(text) and _TERM.match(text[high]))
            before = bisect_left(begins, m.end()) - 1
            if not cut and (before < 0 or covered[before][1] <= m.start()):
                terms.append({"term": m[0], "start": m.start(), "end": m.end()})
        seen = xxhash.xxh64_intdigest("\n".join(t["term"] for t in terms)) >> 1
        result.append({"entity": f"{kind}:{text[start:end]}", "seen": seen, "terms": terms})
    return result


SPANS = "array<struct<kind: string, start: int, end: int>>"
NEAR = "array<struct<entity: string, seen: long, terms: array<struct<term: string, start: int, end: int>>>>"


def _found(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, a hash and the length of its text, its entities and what stands around them."""
    term = pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    near_type = pa.list_(pa.struct([("entity", pa.string()), ("seen", pa.int64()), ("terms", pa.list_(term))]))
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            found = [entities(text) for text in texts]
            near = [surroundings(text, spans) if spans else [] for text, spans in zip(texts, found)]
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in each] for each in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], batch["size"], pa.array(spans, span_type), pa.array(near, near_type)], names)

    names = ["doc_id", "text_hash", "size", "spans", "near"]
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, size long, spans {SPANS}, near {NEAR}"
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("size"))
    return written(rows.mapInArrow(searched, schema).withColumn("__row", F.monotonically_increasing_id()), "personal-data")


def _shortened(term: str) -> Column:
    """The first half of a term, with a mark that no term holds."""
    return F.concat(F.left(F.col(term), F.expr(f"char_length({term}) div 2")), F.lit("*"))


def disclosing_terms(docs: DataFrame, near: DataFrame, threshold: float = DISCLOSURE, evidence: int = EVIDENCE) -> DataFrame:
    """Terms that give away an entity: ``entity, term, disclosure, replacement``.

    ``near`` holds ``entity, seen, terms`` per occurrence of an entity. Terms count in all of ``docs``. Equal
    surroundings are one piece of evidence, so copies of a text prove nothing.
    """
    size = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    forms = F.explode(F.array(F.col("term"), _shortened("term"))).alias("form")
    around = near.select("entity", "seen", F.explode("terms.term").alias("term")).select("entity", "seen", forms)
    together = around.groupBy("entity", "form", "seen").agg(F.count("*").alias("times"))
    together = together.groupBy("entity", "form").agg(F.count("*").alias("evidence"), F.sum("times").alias("together"))
    together = written(together.where(F.col("evidence") >= evidence), "terms-beside-entities")
    wanted = written(together.select("form").distinct(), "judged-terms")
    # Counted before the join, so that it sees each term once and not at every place.
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term")).groupBy("term").agg(F.count("*").alias("places"))
    judged_words = words.select(forms, "places").join(bounded_broadcast(wanted, wanted.count()), "form")
    everywhere = written(judged_words.groupBy("form").agg(F.sum("places").alias("everywhere")), "term-counts")
    entity_counts = written(near.groupBy("entity").agg(F.count("*").alias("occurrences")), "entity-counts")
    chance = F.least(F.lit(1.0), F.col("occurrences") * (2.0 * REACH / max(size, 1)))
    given = F.least(F.lit(1.0), F.col("together") / F.col("everywhere"))
    disclosure = F.when(chance < 1, 1 - F.ln(given) / F.ln(chance)).otherwise(0.0)
    judged = together.join(everywhere, "form").join(entity_counts, "entity").select("entity", "form", disclosure.alias("disclosure"))
    judged = written(judged, "disclosures")
    terms = judged.where(~F.endswith("form", F.lit("*")) & (F.col("disclosure") > threshold)).withColumnRenamed("form", "term")
    general = judged.where(F.col("disclosure") <= threshold).select("entity", F.col("form").alias("replacement"))
    found = terms.withColumn("replacement", _shortened("term")).join(general.withColumn("allowed", F.lit(True)), ["entity", "replacement"], "left")
    return found.select("entity", "term", "disclosure", F.when(F.col("allowed"), F.col("replacement")).otherwise("").alias("replacement"))


def personal_spans(docs: DataFrame, threshold: float = DISCLOSURE, evidence: int = EVIDENCE) -> DataFrame:
    """What to hide in every row of ``docs`` (``doc_id``, ``text``): ``doc_id, text_hash, spans``.

    ``spans`` is an array of ``kind, start, end, replacement`` in the order of ``KINDS`` and then of ``term``, each by
    place. Places count code points, the end is exclusive. NULL texts are empty. Terms are hidden only
    next to the entity that they give away, so a text without entities stays as it is. Repeated rows
    get equal spans; other columns are ignored.
    """
    found = _found(docs)
    near = found.select("__row", F.inline("near"))
    terms = written(disclosing_terms(docs, near, threshold, evidence), "disclosing-terms")
    places = near.select("__row", "entity", F.inline("terms")).join(bounded_broadcast(terms, terms.count()), ["entity", "term"])
    # A term between two entities may be shortened for one and removed for the other: removal comes first.
    hidden = places.groupBy("__row", "start", "end").agg(F.min("replacement").alias("replacement"))
    hidden = hidden.groupBy("__row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "replacement"))).alias("hidden"))
    plain = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("replacement")))
    more = F.transform("hidden", lambda s: F.struct(F.lit(TERM_KIND).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["replacement"].alias("replacement")))
    return found.join(hidden, "__row", "left").select("doc_id", "text_hash", F.concat(plain, F.coalesce(more, F.slice(plain, 1, 0))).alias("spans"))


def hide(text: str | None, spans: list[dict]) -> str | None:
    """A text with its spans replaced. Where spans overlap, the first one's replacement stands for all."""
    if not text or not len(spans):
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at : span["start"]], span["replacement"]]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def without_personal_data(docs: DataFrame, threshold: float = DISCLOSURE, evidence: int = EVIDENCE) -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in ``text``; everything else as it was."""
    spans = personal_spans(docs, threshold, evidence).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    spans = written(spans.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans")), "spans")

    @F.pandas_udf("string")
    def hidden(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([hide(text, [] if each is None else each) for text, each in zip(texts, found)], dtype=object)

    joined = docs.join(spans, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash")), "left")
    return joined.select(*[hidden(docs["text"], F.col("__spans")).alias("text") if name == "text" else docs[name] for name in docs.columns])
