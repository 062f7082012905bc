"""Courses of illness: diagnoses that many patients have one after the other."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SHARE = 0.001
#: Fewer patients than this could be recognised by their sequence.
MIN_PATIENTS = 10
LONGEST = 4


def diagnosis_sequences(
    stays: DataFrame, min_share: float = MIN_SHARE, longest: int = LONGEST, min_patients: int = MIN_PATIENTS
) -> DataFrame:
    """``SECUENCIA, DIAGNOSTICOS, PACIENTES, PROPORCION``: each frequent sequence and how many patients have it.

    A sequence reads ``I10 > I50+N18``: admitted with I10, and on some later day with both others. Other
    stays may lie between. It counts once a patient, and needs ``min_share`` of all patients with a
    diagnosis and at least ``min_patients``. ``longest`` bounds its diagnoses, which are three-character
    categories whatever their case. Stays without a diagnosis or an admission date are left out.
    """
    category = F.upper(F.substring(F.trim("AFECPRIN"), 1, 3))
    coded = stays.select("PACIENTE", "INGRESO", category.alias("CAUSA")).where("CAUSA <> '' AND INGRESO IS NOT NULL")
    days = coded.groupBy("PACIENTE", "INGRESO").agg(F.collect_set("CAUSA").alias("causes"))
    by_day = F.sort_array(F.collect_list(F.struct("INGRESO", "causes")))
    courses = days.groupBy("PACIENTE").agg(F.transform(by_day, lambda day: day["causes"]).alias("sequence")).select("sequence").checkpoint()
    patients = courses.count()
    support = max(min_share, (min_patients - 0.5) / max(patients, 1))  # half a patient less, as the share is rounded up again
    found = PrefixSpan(minSupport=min(support, 1.0), maxPatternLength=longest).findFrequentSequentialPatterns(courses)
    named = F.transform("sequence", lambda day: F.array_join(F.sort_array(day), "+"))
    return found.where(F.col("freq") >= min_patients).select(
        F.array_join(named, " > ").alias("SECUENCIA"),
        F.size(F.flatten("sequence")).alias("DIAGNOSTICOS"),
        F.col("freq").alias("PACIENTES"),
        (F.col("freq") / F.lit(patients)).alias("PROPORCION"),
    )
