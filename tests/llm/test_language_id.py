import random

import pytest

from corazon.llm.language_id import keep_identified, labelled_sample, language_of, letters, subword_shares, train
from corazon.llm.jobs import document_languages

PIECES = {"north": ["thra", "shel", "wick"], "south": ["oua", "eira", "zinho"], "east": ["ски", "ова", "жен"]}


def made_up(lang, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(PIECES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 60)))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(n, lang, made_up(lang, n)) for n in range(200) for lang in PIECES]
    rows += [(900, None, "no label"), (901, "north", None), (902, "south", "123 --"), (903, "east", "")]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string")


def test_learns_made_up_languages(spark, labelled):
    model = train(labelled, per_language=100)
    texts = [(lang, made_up(lang, 5000 + n)) for n in range(100) for lang in PIECES] + [("und", t) for t in (None, "", " \n", "42!")]
    docs = spark.createDataFrame(texts, "truth string, text string").coalesce(2)
    rows = docs.select("truth", language_of(docs, model).alias("found")).collect()
    assert sum(r.found.lang == r.truth for r in rows) >= len(rows) - 2
    assert all(0 <= r.found.score <= 1 and (r.found.rejected or r.truth != "und") for r in rows)
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.where("truth = 'und'").count() == 0 and kept.count() >= 290


def test_held_out_accuracy_on_documents(spark, medium_dir):
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, medium_dir).join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_long_texts_are_hashed_whole():
    body = letters("Ab cd " * 300_000)
    assert abs(subword_shares(body).sum() - 1) < 1e-3
    assert letters("Été-2x") == " été x ".encode()


def test_without_labels_everything_is_undetermined(spark, labelled):
    model = train(labelled.limit(0))
    assert {r[0] for r in labelled.select(language_of(labelled, model)["lang"]).collect()} == {"und"}


def test_every_language_is_learned(spark):
    rows = spark.range(210 * 3).selectExpr("id AS doc_id", "concat('lang', id % 210) AS lang", "concat('word ', id) AS text")
    assert len(set(labelled_sample(rows)[0])) == 210


def test_fractions_and_numbers_are_no_letters():
    assert [letters(text) for text in ("½ ² ①", "٣ 12", "_", "½ a")] == [b"", b"", b"", " ½ a ".encode()]
