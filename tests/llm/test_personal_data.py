import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corazon.llm.personal_data import entities, personal_spans, without_personal_data
from tests.llm.rows import ODD_TEXTS, documents, words

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    """Every kind by its pattern alone, with the checks worked out digit by digit."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(reversed(digits))]
            passes = {
                "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15,
            }
            if passes[kind]:
                found.append((kind, *m.span()))
    return found


PIECES = ["a", "B_", "@", ".", "x.y", "-", "+", "1", "255", "256", "007", " ", "(", ")", "4111111111111111", "4111 1111 1111 1111", "é", "%", "\n", "a@b.c", "1.2.3.4"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_entities_equal_a_search_by_pattern(text):
    assert entities(text) == plain_search(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "a@" * 300_000, "+1" + " " * 1_000_000, "1." * 300_000):
        assert len(entities(text)) < 80_000


# The people and addresses below are made up for the tests.
def owner_texts():
    """A name that stands beside one address and nowhere else, and common words around both."""
    texts = [f"{' '.join(words(n, 9))} Zebulonka owner@mail.example.org of {' '.join(words(n + 50, 9))}" for n in range(8)]
    return texts + [" ".join(words(n, 60)) + " of" for n in range(100, 160)]


def test_a_word_that_gives_an_address_away_is_hidden(spark):
    docs = documents(spark, owner_texts() + ODD_TEXTS, extra=True)
    before, after = ({r.doc_id: r for r in rows.collect()} for rows in (docs, without_personal_data(docs)))
    assert docs.columns == without_personal_data(docs).columns
    for n, row in after.items():
        if n < 8:
            assert row.text == before[n].text.replace("Zebulonka owner@mail.example.org", " [EMAIL]")
        else:
            assert row == before[n]


def test_the_shared_half_of_a_word_may_stay(spark):
    texts = owner_texts() + [f"Zebulon and Zebuline {' '.join(words(n, 5))}" for n in range(60)]
    texts = [*texts, *[" Zebu" + "lith" for _ in range(400)]]
    hidden = without_personal_data(documents(spark, texts)).where("doc_id < 8").collect()
    assert all("Zebu* [EMAIL]" in row.text for row in hidden)


def test_copies_prove_nothing(spark):
    texts = ["Zebulonka owner@mail.example.org wrote"] * 50 + [" ".join(words(n, 60)) for n in range(40)]
    spans = personal_spans(documents(spark, texts)).select(F.explode("spans.kind").alias("kind")).distinct().collect()
    assert [r.kind for r in spans] == ["email"]


def test_empty_table_and_null_ids(spark):
    assert personal_spans(documents(spark, ["a"]).limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "to a@b.example"), (None, "to a@b.example"), (None, None)], "doc_id long, text string")
    assert sorted(str(r.text) for r in without_personal_data(nameless).collect()) == ["None", "to [EMAIL]", "to [EMAIL]"]
