"""Small made-up documents for the tests, with NULLs, blanks, ties and repeats among them."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["w" + str(rng.randrange(vocabulary)) for _ in range(count)]


def documents(spark, texts, extra=False):
    """A documents table of the texts, numbered in order; ``extra`` adds columns whose names clash."""
    rows = [(n, t, ["en", "de", None][n % 3], ["a", "b", None][n % 3], None if t is None else len(t)) for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, COLUMNS)
    if extra:
        for name in ("fingerprint", "component_id", "digest", "size", "shard", "slot", "rank", "part", "begin", "copies", "kept", "first", "last", "source_size"):
            df = df.selectExpr("*", f"'other' AS `{name}`")
    return df


ODD_TEXTS = [None, "", "   ", "\t\n", "one", "One two", "one  two", None, "ünï cödé \x0b tab", "a" * 5000, "", "!!! ...", "x " * 3000]
