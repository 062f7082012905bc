import os
from collections import Counter

import pytest

from corazon.llm.token_counts import RankFile, commit_batch, token_totals

IMAGE = "struct<source: string, lang: string, text: string>"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with rank files")
    return RankFile(os.path.join(folder, "byte_bpe_50k.tiktoken"), "byte-50k")


def test_totals_follow_inserts_deletes_and_revisions(spark, scratch, tokenizer):
    a, b, c, d = ("web", "en", "some words"), ("web", "en", "more words, revised"), (None, None, None), ("book", "de", "ein Wort " * 900)
    moved = ("book", "en", "more words, revised again")
    batches = [[(None, a), (None, b), (None, c), (None, d), (None, a)], [(a, None), (b, moved), (d, None)]]
    for number, replay in ((0, 0), (1, 1), (1, 1), (0, 0)):  # both batches are committed again
        commit_batch(spark.createDataFrame(batches[replay], f"before {IMAGE}, after {IMAGE}"), tokenizer, f"{scratch}/totals", number)
    expected, documents = Counter(), Counter()
    for source, lang, text in (a, moved, c):
        expected[source, lang] += tokenizer.count(text)
        documents[source, lang] += 1
    rows = token_totals(spark, f"{scratch}/totals").collect()
    assert {(r.source, r.lang): (r.tokens, r.documents) for r in rows} == {k: (expected[k], documents[k]) for k in documents}
    assert {r.tokenizer for r in rows} == {"byte-50k"}


def test_an_empty_batch_adds_nothing(spark, scratch, tokenizer):
    commit_batch(spark.createDataFrame([], f"before {IMAGE}, after {IMAGE}"), tokenizer, f"{scratch}/empty", 0)
    assert token_totals(spark, f"{scratch}/empty").count() == 0


def test_no_batches_yet_and_a_very_long_run_of_blanks(spark, scratch, tokenizer):
    assert token_totals(spark, f"{scratch}/nothing").count() == 0
    assert tokenizer.count("a" + " " * 2_000_000 + "b") == tokenizer.count("a" + " " * 1_000 + "b") + 1_999_000
