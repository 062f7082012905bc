"""Byte-pair encoding with tiktoken that also takes texts with enormous runs of white space.

The encoder's pattern matcher gives up on a run of a million blanks. Such a run is one unit of the
pattern, but for its last character, which belongs to what follows. So long runs are cut out and
encoded as units of their own, which gives the same tokens.
"""

from __future__ import annotations

import re

#: How the published vocabularies split text before merging byte pairs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = 100_000
#: Python counts four control characters as white space that the encoder doesn't.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_RUN)


def byte_pair_encoding(name: str, ranks: dict[bytes, int]):
    import tiktoken

    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding, text: str) -> list[int]:
    """Token ids of a text; strings of special tokens are ordinary text."""
    if len(text) < LONG_RUN:
        return encoding.encode_ordinary(text)
    tokens, at = [], 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += encoding.encode_ordinary(text[at : run.start()])
        tokens += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])
