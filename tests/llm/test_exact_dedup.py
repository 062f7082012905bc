import hashlib
import re
from collections import defaultdict

from corazon.llm.exact_dedup import duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents


def test_every_row_names_its_winner(spark):
    texts = [*ODD_TEXTS, *["same text"] * 60, "same  text", "sametext ", "same text\n\n", *[f"text {n % 90}" for n in range(200)]]
    normal = [re.sub(r"[\x20\x09-\x0D]+", "", t or "") for t in texts]
    groups = defaultdict(list)
    for n, t in enumerate(normal):
        groups[t].append(n)
    rows = {r.doc_id: r for r in duplicate_groups(documents(spark, texts, extra=True), support=0.05).collect()}
    assert len(rows) == len(texts)
    for n, row in rows.items():
        members = groups[normal[n]]
        best = min(members, key=lambda m: (-len(texts[m] or ""), m))
        assert (row.keep_id, row.group_size, row.kept) == (best, len(members), n == best)
        assert row.text_sha256 == hashlib.sha256(normal[n].encode()).hexdigest()


def test_no_python_runs_on_the_executors(spark):
    plan = duplicate_groups(documents(spark, ["a", "b"]))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


def test_empty_table(spark):
    assert duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0
