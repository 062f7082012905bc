import datetime as dt
import math
import random

from corazon.streaming.death_alarms import surge_alarms


def day_by_day(counts):
    """Alarms by going through the days one after another."""
    last = max(day for _, day in counts)
    for state in {state for state, _ in counts}:
        for year in range(2016, last.year + 1):
            before = [counts.get((state, dt.date(year - 1, 1, 1) + dt.timedelta(n)), 0) for n in range((dt.date(year, 1, 1) - dt.date(year - 1, 1, 1)).days)]
            mean = sum(before) / len(before)
            spread = math.sqrt(sum((n - mean) ** 2 for n in before) / len(before))
            day, excess = dt.date(year, 1, 1), 0.0
            while mean and day.year == year and day <= last:
                deaths = counts.get((state, day), 0)
                excess = max(0.0, excess + deaths - mean - spread / 2)
                if excess > 5 * spread:
                    yield state, day, deaths, round(mean, 9), round(excess, 6)
                day += dt.timedelta(1)


def test_alarms_equal_a_walk_through_the_days(spark):
    rng, counts = random.Random(3), {}
    for n in range(1500):
        day = dt.date(2015, 1, 1) + dt.timedelta(rng.randrange(1100))
        counts[rng.choice([1, 2]), day] = rng.choice([1, 1, 2, 3]) * (3 if day.month == 8 else 1)
    counts[3, dt.date(2015, 5, 1)] = 2  # a state whose later years have nothing to compare with
    found = surge_alarms(spark.createDataFrame([(*key, n) for key, n in counts.items()], "ENT_RESID int, DIA date, MUERTES long")).collect()
    expected = sorted(day_by_day(counts))
    assert sorted((r.ENT_RESID, r.DIA, r.MUERTES, round(r.ESPERADAS, 9), round(r.EXCESO, 6)) for r in found) == expected and expected


def test_no_counts_no_alarms(spark):
    assert surge_alarms(spark.createDataFrame([], "ENT_RESID int, DIA date, MUERTES long")).count() == 0
