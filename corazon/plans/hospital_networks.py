"""What ties hospitals and patients together: shared days on the ward, and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corazon.functions import starts_with_code
from corazon.operators import bounded_broadcast
from corazon.plans.discharges import HEART_PREFIX

INFECTIOUS_CHAPTERS = ("A", "B")
TRANSFER_REASON = 4
TRANSFER_DAYS = 1
#: Chance that a walk along transfers goes on to the next hospital instead of starting anew.
FOLLOWED = 0.85
TOLERANCE = 1e-10
STAY = ("PACIENTE", "CLUES", "INGRESO", "ALTA")


def infectious_days(stays: DataFrame) -> DataFrame:
    """Per hospital and day, what is needed to count the infectious patients of any span of days.

    A patient's overlapping infectious stays are one period. ``PRESENTES`` and ``EMPIEZAN`` count the periods that
    cover the day and begin on it. ``VUELVEN`` lists, for patients whose period ends on this day, when
    their next one begins.
    """
    order = Window.partitionBy("PACIENTE", "CLUES").orderBy("INGRESO", "ALTA")
    so_far = F.max("ALTA").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(so_far.isNull() | (F.col("INGRESO") > so_far), 1).otherwise(0)
    numbered = stays.where("INFECCIOSA").withColumn("__begins", begins).withColumn("__period", F.sum("__begins").over(order))
    periods = numbered.groupBy("PACIENTE", "CLUES", "__period").agg(F.min("INGRESO").alias("DESDE"), F.max("ALTA").alias("HASTA"))
    periods = periods.withColumn("VUELVE", F.lead("DESDE").over(Window.partitionBy("PACIENTE", "CLUES").orderBy("DESDE")))
    return periods.withColumn("DIA", F.explode(F.sequence("DESDE", "HASTA"))).groupBy("CLUES", "DIA").agg(
        F.count(F.lit(1)).alias("PRESENTES"),
        F.count_if(F.col("DIA") == F.col("DESDE")).alias("EMPIEZAN"),
        F.collect_list(F.when(F.col("DIA") == F.col("HASTA"), F.col("VUELVE"))).alias("VUELVEN"),
        F.min("PACIENTE").alias("PRIMERO"),
        F.max("PACIENTE").alias("ULTIMO"),
    )


def infection_contacts(stays: DataFrame) -> DataFrame:
    """Stays that share a day in one hospital with an infectious patient, with the number of such patients.

    Pairs of stays are never formed: a busy hospital would have far too many. Stays are spread over
    their days and meet one row per hospital and day. The patients met are those present on the first
    day and those who come later, less those who left and came back in between, who count once.
    """
    infectious = F.lit(False)
    for chapter in INFECTIOUS_CHAPTERS:
        infectious = infectious | F.coalesce(starts_with_code("AFECPRIN", chapter), F.lit(False))
    kept = stays.where("CLUES IS NOT NULL AND ALTA >= INGRESO").groupBy(*STAY).agg(F.bool_or(infectious).alias("INFECCIOSA"))
    own = kept.where("INFECCIOSA").groupBy("PACIENTE", "CLUES").agg(F.collect_list(F.struct("INGRESO", "ALTA")).alias("__own"))
    ill_then = F.exists("__own", lambda s: (s["INGRESO"] <= F.col("ALTA")) & (s["ALTA"] >= F.col("INGRESO")))
    placed = kept.join(own, ["PACIENTE", "CLUES"], "left").withColumn("__self", F.coalesce(ill_then, F.lit(False)).cast("long"))
    met = placed.withColumn("DIA", F.explode(F.sequence("INGRESO", "ALTA"))).join(infectious_days(kept), ["CLUES", "DIA"])
    arrived = F.when(F.col("DIA") == F.col("INGRESO"), F.col("PRESENTES")).otherwise(F.col("EMPIEZAN"))
    again = F.size(F.filter("VUELVEN", lambda day: day <= F.col("ALTA")))
    others = (F.col("PRIMERO") != F.col("PACIENTE")) | (F.col("ULTIMO") != F.col("PACIENTE"))
    counted = met.groupBy(*STAY, "__self").agg(F.sum(arrived - again).alias("__met"), F.count_if(others).cast("int").alias("DIAS"))
    return counted.where("DIAS > 0").select(*STAY, (F.col("__met") - F.col("__self")).cast("long").alias("CONTACTOS"), "DIAS")


def heart_transfers(stays: DataFrame) -> DataFrame:
    """Transfers of heart-disease patients between hospitals: ``ORIGEN, DESTINO, TRASLADOS``.

    The next stay begins at most a day before or after the discharge, whatever its diagnosis.
    """
    kept = stays.distinct().where("CLUES IS NOT NULL AND ALTA >= INGRESO")
    sent = kept.where((F.col("MOTEGRE") == TRANSFER_REASON) & starts_with_code("AFECPRIN", HEART_PREFIX))
    sent = sent.select("PACIENTE", F.col("CLUES").alias("ORIGEN"), "ALTA")
    received = kept.select("PACIENTE", F.col("CLUES").alias("DESTINO"), "INGRESO")
    near = F.abs(F.datediff("INGRESO", "ALTA")) <= TRANSFER_DAYS
    pairs = sent.join(received, "PACIENTE").where(near & (F.col("ORIGEN") != F.col("DESTINO")))
    return pairs.groupBy("ORIGEN", "DESTINO").agg(F.count(F.lit(1)).alias("TRASLADOS"))


def referral_ranking(transfers: DataFrame, steps: int = 5) -> DataFrame:
    """How central each hospital is among ``transfers``, next to what it sent and received.

    ``CENTRALIDAD`` is where a patient is found who keeps being transferred, now and then starting anew at
    any hospital; a hospital that sends nobody on sends to all alike. That last rule only scales the
    result, so it is left out of the passes and made up for by dividing by the sum. ``steps`` passes run
    as one job, and jobs repeat until no hospital changes by more than a ten-billionth of the mean.
    """
    ends = F.inline(F.array(
        F.struct(F.col("ORIGEN").alias("CLUES"), F.col("TRASLADOS").alias("ENVIADOS"), F.lit(0).cast("long").alias("RECIBIDOS")),
        F.struct(F.col("DESTINO").alias("CLUES"), F.lit(0).cast("long").alias("ENVIADOS"), F.col("TRASLADOS").alias("RECIBIDOS")),
    ))
    hospitals = transfers.select(ends).groupBy("CLUES").agg(F.sum("ENVIADOS").alias("ENVIADOS"), F.sum("RECIBIDOS").alias("RECIBIDOS"))
    ranks = hospitals.withColumn("rank", F.lit(1.0)).checkpoint()
    sent = ranks.select(F.col("CLUES").alias("ORIGEN"), "ENVIADOS")
    shares = transfers.join(sent, "ORIGEN").select("ORIGEN", "DESTINO", (F.col("TRASLADOS") / F.col("ENVIADOS")).alias("share")).checkpoint()
    count, change = ranks.count(), 1.0
    while change > TOLERANCE:
        for _ in range(steps):
            before = ranks.select(F.col("CLUES").alias("ORIGEN"), F.col("rank").alias("from"))
            passed = shares.join(bounded_broadcast(before, count), "ORIGEN").groupBy(F.col("DESTINO").alias("CLUES")).agg(F.sum(F.col("share") * F.col("from")).alias("got"))
            moved = 1 + FOLLOWED * F.coalesce("got", F.lit(0.0))
            ranks = ranks.join(bounded_broadcast(passed, count), "CLUES", "left").select("CLUES", "ENVIADOS", "RECIBIDOS", moved.alias("rank"), F.col("rank").alias("last"))
        ranks = ranks.checkpoint()
        change, total = ranks.agg(F.max(F.abs(F.col("rank") - F.col("last"))), F.sum("rank")).first()
        ranks = ranks.drop("last")
        if change is None:
            return ranks.withColumnRenamed("rank", "CENTRALIDAD")
    return ranks.select("CLUES", "ENVIADOS", "RECIBIDOS", (F.col("rank") / total).alias("CENTRALIDAD"))
