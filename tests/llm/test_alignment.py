import hashlib
import json
import os
from collections import Counter

import pytest

from corazon.llm.alignment import TokenizerPair, token_alignment
from tests.llm.rows import ODD_TEXTS, documents, words


@pytest.fixture(scope="module")
def pair():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return TokenizerPair(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain_tokens():
    """Both tokenizers by their own libraries: a text's ``(id, bytes)`` on either side."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    with open(f"{folder}/byte_bpe_50k.json") as file:
        names = {number: token for token, number in json.load(file)["model"]["vocab"].items()}
    # A byte-level letter stands for itself if printable, else for the next byte that is not.
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def piece_bytes(number):
        name = second.id_to_piece(number)
        return bytes.fromhex(name[3:5]) if second.is_byte(number) else name.replace("▁", " ").encode()

    def tokens(text):
        a = [(n, bytes(hidden[ord(c) - 256] if ord(c) > 255 else ord(c) for c in names[n])) for n in first.encode(" " + text, add_special_tokens=False).ids]
        return a, [(n, piece_bytes(n)) for n in second.encode(text)]

    return tokens


def brute_force(texts, plain_tokens):
    """Groups by walking both token lists; counts over all links one by one."""
    groups = []
    for text in texts:
        a, b = plain_tokens(text) if text else ([], [])
        body = (" " + (text or "")).encode()
        found = []
        if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == body:
            ends = [{sum(len(t) for _, t in side[: n + 1]) for n in range(len(side))} for side in (a, b)]
            common = sorted(ends[0] & ends[1])
            found = [([], []) for _ in common]
            for which, side in enumerate((a, b)):
                at, group = 0, 0
                for number, token in side:
                    at += len(token)
                    found[group][which].append(number)
                    group += at == common[group]
        groups.append(found)
    links = [Counter((a, b) for one, two in found for a in one for b in two) for found in groups]
    counts = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), texts_linking in counts.items():
        best[a] = max(best.get(a, 0), texts_linking)
    for found, linked in zip(groups, links):
        line = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in found)
        yield (
            sum(len(one) for one, _ in found), sum(len(two) for _, two in found), len(found), sum(linked.values()),
            sum(n for (a, b), n in linked.items() if counts[a, b] == best[a]), sum(n * counts[p] for p, n in linked.items()),
            hashlib.sha256(line.encode()).hexdigest() if found else "",
        )


TEXTS = [
    *ODD_TEXTS, "<|endoftext|> and </s> are text", "a ▁ mark", "naïve café 東京 \U0001f600", "tabs\t\tand\n\nlines", "0123456789 " * 30,
    "aab" * 700, "x" + "=" * 999, " leading", "trailing  ", "\x00 zero", "half \x1c\x85 blank", *[" ".join(words(n, 40)) for n in range(12)], "same", "same",
]


@pytest.mark.parametrize("frequent_pairs", [400_000, 10, 0])
def test_figures_equal_a_link_by_link_count(spark, pair, plain_tokens, frequent_pairs):
    result = token_alignment(documents(spark, TEXTS, extra=True), pair, frequent_pairs)
    assert result.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r.doc_id: tuple(r)[1:] for r in result.collect()}
    assert [rows[n] for n in range(len(TEXTS))] == list(brute_force(TEXTS, plain_tokens))


def test_groups_without_a_common_end_are_counted_by_ids(pair, monkeypatch):
    texts = ["aab" * 700, "x" + "=" * 999, "many words and \t\t blanks"]
    expected = pair.align(texts)
    monkeypatch.setattr("corazon.llm.alignment.WIDE_GROUP", 0)
    found = pair.align(texts)
    assert all(list(found[name]) == list(expected[name]) for name in expected)


def test_repeated_rows_and_an_empty_table(spark, pair):
    twice = spark.createDataFrame([(None, "one text"), (None, "one text")], "doc_id long, text string")
    assert [r.count_sum for r in token_alignment(twice, pair).collect()] == [2 * r.n_links for r in token_alignment(twice, pair).collect()]
    assert token_alignment(twice.limit(0), pair).count() == 0
