import random
import time
from itertools import combinations

from corazon.llm.decontamination import BenchmarkIndex, benchmark_overlaps, drop_contaminated
from tests.llm.rows import ODD_TEXTS, documents, words


def test_finds_passages_with_substituted_words(spark):
    items = [words(n, 16 + n, 3000) for n in range(30)]
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(items)] + [(98, None), (99, ""), (100, "two words")], "item_id long, text string")
    rng, texts, planted = random.Random(5), [*ODD_TEXTS], {}
    for n, item in enumerate(items):
        copy = list(item)
        for at in rng.sample(range(len(copy)), len(copy) // 8):  # replaced words
            copy[at] = "swapped"
        planted[len(texts)] = n
        texts.append(" ".join(words(100 + n, 50, 3000) + ["Start,"] + copy + words(200 + n, 50, 3000)).replace(" w1", "   W1"))
    texts += [" ".join(words(300 + n, 200, 3000)) for n in range(40)] + ["two words", "only two words here"]
    planted[len(texts) - 2] = 100  # all there is on its line, unlike the next one
    docs = documents(spark, texts, extra=True)
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs, bench).collect()}
    assert set(found) == set(planted.items())
    assert all(r.agreeing_words >= 0.8 * r.words and (item == 100 or r.words >= len(items[item]) - 4) for (_, item), r in found.items())
    kept = drop_contaminated(docs, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [n for n in range(len(texts)) if n not in planted]
    assert kept.columns == docs.columns


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up test items.
    items = ["Name the largest moon", "Which planet has rings today", "How many legs has a spider", "水の沸点は何度ですか。答えは百度です。", "光速是每秒多少公里？"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [f"Before it {item} and after it" for item in items] + ["Which planet has moons today", "Which planet has two moons", "水は百度で沸く"])
    found = {(r.doc_id, r.item_id, r.agreeing_words) for r in benchmark_overlaps(docs, bench).collect()}
    assert found == {(0, 0, 4), (1, 1, 5), (2, 2, 6), (3, 3, 17), (4, 4, 9), (5, 1, 4)}
    assert [r.doc_id for r in drop_contaminated(docs, bench).collect()] == [6, 7]


def test_any_fifth_of_the_words_can_change():
    for size in (5, 6, 7, 8, 9, 10, 15):
        item = words(size, size, 10**6)
        index = BenchmarkIndex([(7, " ".join(item))])
        for changed in combinations(range(size), size // 5):
            copy = ["other" if n in changed else word for n, word in enumerate(item)]
            assert index.overlaps(" ".join(["before", *copy, "after"])), changed


def test_empty_tables(spark):
    docs, bench = documents(spark, ["a b c"]), spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(docs, bench).count() == 0
    assert drop_contaminated(docs, bench).count() == 1
    assert benchmark_overlaps(docs.limit(0), spark.createDataFrame([(1, "a b c d e f g h i j k l")], "item_id long, text string")).count() == 0


def test_short_items_count_as_whole_lines_only():
    index = BenchmarkIndex([(1, "Yes."), (2, "the answer is"), (3, "---")])
    assert index.overlaps("One line\nThe answer: is\n\nyes\nyes") == [(1, 5, 1, 1), (2, 2, 3, 3)]
    assert index.overlaps("the answer is yes") == [] == index.overlaps("---")


def test_many_repeated_words_take_a_moment():
    index = BenchmarkIndex([(1, "zero " * 40), (2, "zero one " * 20)])
    begin = time.process_time()
    assert [hit[0] for hit in index.overlaps("zero " * 50_000)] == [1]
    assert time.process_time() - begin < 20
