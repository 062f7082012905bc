from collections import defaultdict

import numpy as np
import pytest

from corazon.llm.sharding import hilbert_index, hilbert_shards, write_shards
from tests.llm.rows import ODD_TEXTS, documents


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_neighbouring_steps(axes, bits):
    cells = np.stack(np.meshgrid(*[range(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_even_and_slots_have_no_gaps(spark, shards):
    docs = documents(spark, ODD_TEXTS * 4 + ["same"] * 40, extra=True)
    rows = hilbert_shards(docs, shards).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(92))
    assert {(r["rank"], r.part, r.begin) for r in rows} == {("other",) * 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(shards)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_more_shards_than_rows_and_no_rows(spark):
    docs = documents(spark, ["a", None])
    assert sorted((r.slot) for r in hilbert_shards(docs, 8).collect()) == [0, 0]
    assert hilbert_shards(docs.limit(0), 8).count() == 0


def test_shards_cover_narrow_ranges_and_keep_all_rows(spark, scratch):
    rows = [(n, str(n % 16), ["de", "en", "es", "fr"][n // 16 % 4], n * 7919 % 1000) for n in range(4096)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long")
    write_shards(hilbert_shards(docs, 64), f"{scratch}/shards")
    read = spark.read.parquet(f"{scratch}/shards")
    assert read.count() == 4096
    # A reader that filters on one column skips most shards by their value ranges.
    for column, value in (("source", "5"), ("n_chars", 500)):
        hit = read.groupBy("shard").agg({column: "min"}).join(read.groupBy("shard").agg({column: "max"}), "shard")
        assert hit.where((hit[f"min({column})"] <= value) & (hit[f"max({column})"] >= value)).count() <= 32


def test_sources_that_differ_late_in_their_names_lie_apart(spark):
    names = ["https://alpha", "https://beta", "https://gamma", "zzz"]
    docs = spark.range(400).selectExpr("id AS doc_id", f"element_at(split('{','.join(names)}', ','), int(id % 4) + 1) AS source")
    rows = hilbert_shards(docs, 4, columns=("source",)).collect()
    assert {(r.shard, r.source) for r in rows} == set(enumerate(names))
