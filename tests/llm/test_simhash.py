import itertools
import random
import re

import pytest
import xxhash

from corazon.llm.components import connected_components
from corazon.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents, words


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest reachable position of each fingerprint, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_groups_match_all_pairs(spark):
    base = words(1, 120)
    edited = [" ".join(base[:i] + [f"edit{i}"] + base[i + 1 :]) for i in range(0, 120, 2)]
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base).upper(), *edited, *[" ".join(words(s, 40)) for s in range(30)]]
    rows = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts, extra=True)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[n].fingerprint % (1 << 64) for n in range(len(texts))] == prints
    assert [rows[n].component_id for n in range(len(texts))] == plain_groups(prints, 2)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_crowded_families(spark, distance):
    rng = random.Random(distance)
    centre, prints = rng.getrandbits(64), set()
    for _ in range(150):  # a dense family around one value, and values all over
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(12), rng.randrange(5))), rng.getrandbits(64)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r.component for r in connected_components(fingerprint_links(table, distance)).collect()}
    expected = plain_groups([p % (1 << 64) for p in prints], distance)
    assert [found.get(p, p) for p in prints] == [prints[g] for g in expected]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(200)] + [(500, 501), (7, 7), (501, 500)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(1, 201)}, 501: 500}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(3, 60))
    docs = documents(spark, [text, "other words here", text, None, ""], extra=True)
    kept = drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert kept.columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0
