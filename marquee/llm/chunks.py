"""Tokenize long texts quickly by remembering the ids of blank-separated chunks.

A token of the supported tokenizers never spans the boundary between a non-blank character and
a following blank. A text can therefore be cut there, each chunk encoded by itself and the ids
joined, with exactly the ids of the whole text. Most chunks are words seen before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

import regex

T = TypeVar("T")

SPACE = regex.compile(r"\s")
CHUNK = regex.compile(r"\s*\S+|\s+")
# Longest chunk that is remembered, and how many are, so that memory stays bounded.
MEMO_CHARS, MEMO_CHUNKS = 40, 600_000


class ChunkMemo(dict):
    """Maps the part of a text between two single blanks to what ``encode`` makes of it.

    ``encode`` gets the part with its leading blank. The value is None for a part that borders
    on further white space, where cutting at the blank would split a run of white space.
    """

    def __init__(self, encode: Callable[[str], T]):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> T | None:
        clean = bool(part) and not SPACE.match(part[0]) and not SPACE.match(part[-1])
        value = self.encode(" " + part) if clean else None
        if len(part) <= MEMO_CHARS and len(self) < MEMO_CHUNKS:
            self[part] = value
        return value

    def pieces(self, text: str) -> Iterable[T]:
        """What ``encode`` makes of the chunks of ``text``, in order."""
        if not text:
            return []
        first, *rest = text.split(" ")
        values = list(map(self.__getitem__, rest))
        if None in values or not first or SPACE.match(first[-1]):
            return [self[c[1:]] if c[0] == " " and len(c) > 1 and not SPACE.match(c[1])
                    else self.encode(c) for c in CHUNK.findall(text)]
        return [self.encode(first), *values]
