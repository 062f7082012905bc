import datetime as dt

from corazon.sources.record_history import add_snapshots, as_known_on
from corazon.sources.snapshots import MergedTable
from corazon.sources.tables import LANDED_DISCHARGE_COLUMNS

DAYS = [dt.date(2026, month, 1) for month in (1, 2, 3, 4)]
#: Diagnosis of each record in each snapshot; a missing one is omitted there.
SEEN = {"same": "AAAA", "changed": "AABB", "dropped": "AA  ", "back": "A AA", "late": "   A", "back and forth": "ABAB"}


def snapshot(spark, day):
    rows = []
    for name, diagnoses in SEEN.items():
        if (diagnosis := diagnoses[DAYS.index(day)]) != " ":
            rows.append(tuple({"ID": name, "FUENTE": "f", "FECHA_CORTE": day, "AFECPRIN": diagnosis}.get(c) for c in LANDED_DISCHARGE_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} {'date' if c == 'FECHA_CORTE' else 'string'}" for c in LANDED_DISCHARGE_COLUMNS))


def test_snapshots_added_one_by_one_or_at_once(spark, scratch):
    slowly, once = MergedTable(spark, f"{scratch}/slowly"), MergedTable(spark, f"{scratch}/once")
    for day in (*DAYS, DAYS[1], DAYS[3]):  # two of them again
        history = add_snapshots(slowly, snapshot(spark, day))
    everything = snapshot(spark, DAYS[0])
    for day in DAYS[1:]:
        everything = everything.unionByName(snapshot(spark, day))
    rows = {tuple(r) for r in history.collect()}
    assert rows == {tuple(r) for r in add_snapshots(once, everything).collect()} and len(rows) == 1 + 2 + 1 + 2 + 1 + 4
    for turn, day in enumerate(DAYS):
        known = {(r.ID, r.AFECPRIN) for r in as_known_on(history, day + dt.timedelta(3)).collect()}
        assert known == {(name, diagnoses[turn]) for name, diagnoses in SEEN.items() if diagnoses[turn] != " "}
