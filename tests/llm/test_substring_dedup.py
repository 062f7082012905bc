import hashlib

import pytest

from corazon.llm.substring_dedup import remove_repeats
from tests.llm.rows import ODD_TEXTS, documents, words


def plain_removal(texts, size):
    """Kept words per text, by looking up every window in all earlier texts."""
    split = [t.encode().split() if t else [] for t in texts]
    first, kept = {}, []
    for n, own in enumerate(split):
        for i in range(len(own) - size + 1):
            first.setdefault(tuple(own[i : i + size]), n)
    for n, own in enumerate(split):
        gone = set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i : i + size])] < n:
                gone.update(range(i, i + size))
        kept.append([w for i, w in enumerate(own) if i not in gone])
    return split, kept


@pytest.mark.parametrize("size", [12, 50])
def test_removal_matches_comparing_all_windows(spark, size):
    passage, other = words(1, 70), words(2, 140)
    texts = [*ODD_TEXTS, " ".join(words(3, 30) + passage + words(4, 30)), " ".join(passage), " ".join(other + other), " ".join(words(5, 9) + passage[:55])]
    texts += [" ".join(words(10 + n, 20) + passage[n % 15 :] + words(40 + n, 25) + other[n : n + 48 + n % 5]) for n in range(25)]
    texts += [" ".join(other), " ".join(other[:60] + ["edit"] + other[61:]), " ".join(passage).upper(), " ".join(words(6, size - 1))]
    split, kept = plain_removal(texts, size)
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts, extra=True), size).collect()}
    for n in range(len(texts)):
        assert (rows[n].n_words, rows[n].n_removed) == (len(split[n]), len(split[n]) - len(kept[n])), n
        assert rows[n].kept_sha256 == hashlib.sha256(b" ".join(kept[n])).hexdigest()
        assert rows[n].text.encode().split() == kept[n]
        assert sum(s.words for s in rows[n].spans) == rows[n].n_removed


def test_empty_table(spark):
    assert remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0
