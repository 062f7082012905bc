import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

from corazon.plans.diagnosis_sequences import diagnosis_sequences

SCHEMA = "PACIENTE long, INGRESO date, AFECPRIN string"


def sequences_of(days, longest):
    """Every sequence of at most ``longest`` diagnoses in a patient's days, found by trying all choices."""
    each = [(at, cause) for at, causes in enumerate(days) for cause in sorted(causes)]
    for size in range(1, longest + 1):
        for chosen in combinations(each, size):
            parts = defaultdict(list)
            for at, cause in chosen:
                parts[at].append(cause)
            yield " > ".join("+".join(part) for part in parts.values())


def test_equals_trying_every_choice(spark):
    rng, start = random.Random(3), date(2024, 1, 1)
    rows = [(rng.randrange(30), start + timedelta(rng.randrange(5)), rng.choice(["I10", "i109", "I50", " N18", "J18X"])) for _ in range(300)]
    rows += rows[:10] + [(1, None, "I10"), (2, start, None), (3, start, ""), (99, start, " ")]
    courses = defaultdict(lambda: defaultdict(set))
    for patient, day, cause in rows:
        if day and cause and cause.strip():
            courses[patient][day].add(cause.strip().upper()[:3])
    counts = Counter(s for days in courses.values() for s in set(sequences_of([days[d] for d in sorted(days)], 3)))
    stays = spark.createDataFrame(rows, SCHEMA)
    for share, least, needed in ((0.1, 1, 0.1 * len(courses)), (0.001, 5, 5)):
        expected = {s: n for s, n in counts.items() if n >= needed}
        found = diagnosis_sequences(stays, min_share=share, longest=3, min_patients=least).collect()
        assert {r.SECUENCIA: r.PACIENTES for r in found} == expected and len(found) == len(expected)
        assert any(">" in s and "+" in s for s in expected)
        assert all(abs(r.PROPORCION - r.PACIENTES / len(courses)) < 1e-12 for r in found)


def test_few_or_no_patients(spark):
    for patients in (0, 9):
        rows = [(n, date(2024, 1, 1), "I10") for n in range(patients)]
        assert diagnosis_sequences(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert diagnosis_sequences(spark.createDataFrame([], SCHEMA)).count() == 0
