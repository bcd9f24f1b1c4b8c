"""Reading the vocabulary files of byte-level tokenizers.

Such files write every byte as one printable character: printable Latin-1
bytes stand for themselves, the rest follow from code point 256 on.
"""

from __future__ import annotations

import json
from typing import NamedTuple

PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


class Vocabulary(NamedTuple):
    """``tokens``: id of each token's bytes; ``merges``: pairs of ids, first merged first; ``added``: id of each added token's text."""

    tokens: dict[bytes, int]
    merges: list[tuple[int, int]]
    added: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    ids = stored["model"]["vocab"]
    added = {t["content"]: t["id"] for t in stored["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    return Vocabulary(
        {bytes(BYTE_OF[c] for c in token): i for token, i in ids.items() if token not in added},
        [(ids[left], ids[right]) for left, right in merges],
        added,
    )
