"""The jobs over a data folder: their columns, worked out again from the tables in plain Python."""

import hashlib

from corazon.llm import jobs
from tests.llm.test_personal_data import plain_search


def test_personal_data_of_every_document(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = jobs.personal_data_spans(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        found = plain_search(texts[row.doc_id])
        line = ",".join(":".join(map(str, span)) for span in found)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in found) for k in ("email", "ip", "card", "phone")]
        assert row.base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert row.spans == line or row.spans.startswith(line + ",term:")
