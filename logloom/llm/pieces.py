"""Encoding long texts piece by piece, each distinct piece once.

The split pattern of byte-level tokenizers never joins a word with what follows the next space, so a
text can be cut before every single space, and around every single line end, that has text on both
sides, and the ids of the text are the ids of its pieces in a row. Most pieces of a corpus repeat; they are looked up.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable

import regex

#: How byte-level vocabularies cut a text before merging, with the white space of Unicode.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_SPLIT = regex.compile(SPLIT_PATTERN).findall
#: The same for ASCII, where Python's own expressions are faster.
_SPLIT_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII).findall
_WIDE_SPACE = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def ids_to_bytes(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def pretokens(piece: str) -> list[str]:
    """The parts of a piece that are merged by themselves."""
    return _SPLIT_ASCII(piece) if piece.isascii() else _SPLIT(piece)


class Memory(dict):
    """Ids of pieces, encoded when first asked for and remembered while they take less than ``keep`` bytes."""

    def __init__(self, encode: Callable[[str], bytes], before: str, keep: int):
        super().__init__()
        self.encode, self.before, self.keep, self.held = encode, before, keep, 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(self.before + piece)
        if self.held < self.keep:
            self[piece] = ids
            self.held += 200 + 2 * len(piece) + len(ids)  # with what Python adds to each
        return ids

    def make_room(self) -> None:
        if self.held >= self.keep:
            self.clear()
            self.held = 0


class PieceEncoder:
    """Turns whole texts into ids (little-endian unsigned 32-bit) with ``encode`` applied to pieces.

    Pieces are remembered in about ``keep`` bytes; when these are used up, the memory starts afresh with the next text.
    """

    def __init__(self, encode: Callable[[str], bytes], keep: int = 150_000_000):
        self.first, self.later = Memory(encode, "", keep // 4), Memory(encode, " ", keep - keep // 4)

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        self.first.make_room()
        self.later.make_room()
        if _WIDE_SPACE.search(text):
            return self._joined(_SINGLE_SPACE.split(text))
        return self.first["\n"].join([self._joined(line.split(" ")) for line in text.split("\n")])

    def _joined(self, pieces: list[str]) -> bytes:
        return self.first[pieces[0]] + b"".join(map(self.later.__getitem__, pieces[1:]))
