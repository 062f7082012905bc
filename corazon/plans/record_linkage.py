"""Linking the records of two files that share no key and both hold errors.

Records are compared field by field. An agreement on a rare value says more than one on a common
value, and how often the records of one person agree at all is learned from the files: the agreement
rates and the links are estimated in turn, each from the other.

Only pairs that agree on most groups of fields are compared. Every combination of groups is a key of
its own, and a pair found under several of them counts once.
Under a key shared by very many records a link would be a guess. Such keys are left out, which also
keeps unknown values, such as day 99, from pairing everyone with everyone.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corazon.operators import bounded_broadcast

#: Fields of a death, in groups that are wrong or right together often enough.
DEATH_GROUPS = (
    ("DIA_OCURR", "MES_OCURR"),
    ("ANIO_OCUR", "ENT_RESID"),
    ("DIA_NACIM", "MES_NACIM"),
    ("ANIO_NACIM", "EDAD", "SEXO"),
    ("MUN_RESID", "CAUSA_DEF"),
)
AGREEING_GROUPS = 3
#: Records of one file under a key beyond which the key tells nobody apart.
CROWD = 500
PASSES = 6
#: Links less likely than this are not reported. Above one half, no record can have two.
LEAST_PROBABILITY = 0.5


def _text(field: str) -> Column:
    """A field's value as text; NULL is a value like any other."""
    return F.coalesce(F.col(field).cast("string"), F.lit("\0"))


def _keyed(records: DataFrame, groups: tuple[tuple[str, ...], ...]) -> DataFrame:
    """Each record once per combination of at least ``AGREEING_GROUPS`` groups, with a hash of their values."""
    keys = []
    for size in range(AGREEING_GROUPS, len(groups) + 1):
        for chosen in combinations(range(len(groups)), size):
            mask = sum(1 << n for n in chosen)
            fields = [_text(field) for n in chosen for field in groups[n]]
            keys.append(F.struct(F.lit(mask).alias("groups"), F.xxhash64(F.lit(mask), *fields).alias("key")))
    return records.select("*", F.inline(F.array(*keys)))


def _uncrowded(keyed: DataFrame) -> DataFrame:
    crowded = keyed.groupBy("key").count().where(F.col("count") > CROWD).select("key").persist()
    return keyed.join(bounded_broadcast(crowded, crowded.count()), "key", "left_anti")


def _with_shares(records: DataFrame, others: DataFrame, fields: list[str]) -> DataFrame:
    """``records`` with ``share_<field>``: how much of ``others`` has the same value, at least one record's worth."""
    total = max(others.count(), 1)
    for field in fields:
        shares = others.groupBy(_text(field).alias("__value")).agg((F.count("*") / total).alias("__share"))
        records = records.join(bounded_broadcast(shares, shares.count()), _text(field) == F.col("__value"), "left")
        share = F.least(F.coalesce("__share", F.lit(1 / total)), F.lit(1 - 1e-6))
        records = records.withColumn(f"share_{field}", share).drop("__value", "__share")
    return records


def candidate_pairs(left: DataFrame, right: DataFrame, groups: tuple[tuple[str, ...], ...] = DEATH_GROUPS) -> DataFrame:
    """Pairs worth comparing: ``left_id, right_id, agree, rarity``.

    Bit n of ``agree`` tells whether field n agrees. ``rarity`` is the part of the evidence that does not depend on
    agreement rates: how unlikely this pattern is between two records taken at random, as a logarithm.
    """
    fields = [field for group in groups for field in group]
    # Each record has many keys, so only ids travel with them; the fields are joined to the pairs found.
    one = _uncrowded(_keyed(left, groups)).select(F.col("id").alias("left_id"), "key")
    two = _uncrowded(_keyed(right, groups)).select(F.col("id").alias("right_id"), "key")
    # The files look small next to their keys, so Spark would send all keys of one to every executor.
    found = one.join(two.hint("merge"), "key").select("left_id", "right_id").distinct()
    found = found.join(left.select(F.col("id").alias("left_id"), *fields), "left_id")
    found = found.join(right.select(F.col("id").alias("right_id"), *[F.col(field).alias(f"right_{field}") for field in fields]), "right_id")
    same = {field: F.col(field).eqNullSafe(F.col(f"right_{field}")) for field in fields}
    together = [F.forall(F.array(*[same[field] for field in group]), lambda agrees: agrees).cast("int") for group in groups]
    pairs = _with_shares(found.where(sum(together, F.lit(0)) >= AGREEING_GROUPS), right, fields)
    rarity = [-F.ln(F.when(same[field], F.col(f"share_{field}")).otherwise(1 - F.col(f"share_{field}"))) for field in fields]
    agree = [F.when(same[field], 1 << n).otherwise(0) for n, field in enumerate(fields)]
    return pairs.select("left_id", "right_id", sum(agree, F.lit(0)).alias("agree"), sum(rarity, F.lit(0.0)).alias("rarity"))


def _scored(records: DataFrame, rates: list[float], linked: float, others: int) -> DataFrame:
    """Each record's ``partners`` as pairs, with the probability that both records are one person's.

    A record's partners compete: at most one of them is right, or none with the chance ``1 - linked``.
    """

    def weight(partner: Column) -> Column:
        evidence = partner["rarity"]
        for n, rate in enumerate(rates):
            evidence = evidence + F.when(F.getbit(partner["agree"], F.lit(n)) == 1, math.log(rate)).otherwise(math.log(1 - rate))
        return F.exp(evidence) * (linked / max(others, 1))

    weighed = records.select("left_id", "partners", F.transform("partners", weight).alias("weights"))
    total = F.aggregate("weights", F.lit(0.0), lambda so_far, one: so_far + one) + (1 - linked)
    pairs = weighed.select("left_id", total.alias("__total"), F.inline(F.arrays_zip("partners", "weights")))
    return pairs.select("left_id", "partners.right_id", "partners.agree", (F.col("weights") / F.col("__total")).alias("probability"))


def link_records(left: DataFrame, right: DataFrame, groups: tuple[tuple[str, ...], ...] = DEATH_GROUPS) -> DataFrame:
    """Links between two files as ``left_id, right_id, probability``; no record is in two of them.

    Both files have a unique ``id`` and the fields of ``groups``. No known pairs are needed.
    """
    fields = [field for group in groups for field in group]
    partners = F.collect_list(F.struct("right_id", "agree", "rarity")).alias("partners")
    # With a record's partners in one row, the passes below need no shuffle.
    pairs = candidate_pairs(left, right, groups).groupBy("left_id").agg(partners).checkpoint()
    records, others = left.count(), right.count()
    rates, linked = [0.9] * len(fields), 0.5
    for _ in range(PASSES):
        scored = _scored(pairs, rates, linked, others)
        agreed = [F.sum(F.col("probability") * F.getbit("agree", F.lit(n))) for n in range(len(fields))]
        total, *sums = scored.agg(F.sum("probability"), *agreed).first()
        if not total:
            break
        rates = [min(max(part / total, 0.01), 0.999) for part in sums]
        linked = min(max(total / records, 0.001), 0.999)
    likely = _scored(pairs, rates, linked, others).where(F.col("probability") > LEAST_PROBABILITY)
    best = F.max(F.struct("probability", (-F.col("left_id")).alias("first"), "left_id"))
    return likely.groupBy("right_id").agg(best.alias("best")).select("best.left_id", "right_id", "best.probability")
