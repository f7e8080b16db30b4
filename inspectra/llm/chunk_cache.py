"""Encoding many texts whose words repeat.

The split pattern of byte-level BPE vocabularies never joins what stands on both
sides of a single space between two visible characters. A text can therefore be
encoded word by word, each with the space before it, and words seen before come
from a table.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OTHER_SPACES = re.findall(r"[^\S ]", "".join(map(chr, range(0x3001))))


def _by_word(text: str) -> bool:
    """Whether every space of the text stands alone between two visible characters."""
    if not text or text[0].isspace() or text[-1] == " " or "  " in text:
        return False
    return not any(c in text and (" " + c in text or c + " " in text) for c in _OTHER_SPACES)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with a base64 token and a rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class ChunkCache:
    """Encodes texts with ``encode``, which takes strings and gives the ids of each as little-endian 32-bit integers.

    At most about ``limit`` words, and those of one call, are remembered.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 900_000):
        self._encode, self._limit = encode, limit
        self._words: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        if len(self._words) > self._limit:
            self._words.clear()
        known = self._words
        by_word = [_by_word(t) for t in texts]
        heads, new = [], set()
        for text, simple in zip(texts, by_word):
            if simple:
                text, *words = text.split(" ")
                new.update(set(words).difference(known))
            heads.append(text)
        fresh = list(new)
        del new
        known.update(zip(fresh, self._encode([" " + w for w in fresh])))
        find = known.__getitem__
        for text, simple, head in zip(texts, by_word, self._encode(heads)):
            yield head + b"".join(map(find, text.split(" ")[1:])) if simple else head
