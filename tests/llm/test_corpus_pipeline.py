from collections import Counter

import corpus_pipeline
from tests.llm.rows import documents


def test_every_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    body = docs.where("lang = 'en'").orderBy("doc_id").first().text
    planted = [(9001, f"{body} {item} {body[:300]}"), (9002, body[: len(body) // 2]), (9003, body[: len(body) // 2]), (9004, None), (9005, "12 % 34")]
    rows = [(n, t, "en", "src0", len(t or "")) for n, t in planted]
    docs = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, small_dir).cache()
        if name != "sharding":
            assert after.columns == docs.columns
        kept[name] = Counter(r.doc_id for r in after.select("doc_id").collect())
        docs = after
    assert not {9004, 9005} & kept["language"].keys() and {9001, 9002, 9003} <= kept["language"].keys()
    assert 9002 in kept["near_duplicates"] and 9003 not in kept["near_duplicates"]
    assert 9001 in kept["near_duplicates"] and 9001 not in kept["decontamination"]
    assert kept["mixing"].keys() <= kept["decontamination"].keys() and max(kept["mixing"].values()) > 1
    assert kept["sharding"] == kept["mixing"]


def test_whole_run_and_empty_table(spark, small_dir):
    assert {"shard", "slot"} < set(corpus_pipeline.run(spark, small_dir).columns)
    docs = documents(spark, ["a"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0
