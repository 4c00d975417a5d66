"""Pack a batch of texts into one NumPy array of code points for vectorized counting and hashing."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from functools import cache, cached_property

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15

# Unicode assigns no letter, digit or space beyond its fourth plane.
_CODE_POINT_LIMIT = 0x40000


class CharClass(IntEnum):
    """Character classes, ordered so that ``<=`` can select all letters or all word characters."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    DIGIT = 3
    PUNCTUATION = 4
    SYMBOL = 5
    SPACE = 6


class TextBlock:
    """The code points of a batch of texts, each followed by a line feed. Positions are offsets into the block."""

    def __init__(self, texts: Sequence[str], *, lower: bool = False):
        class_table, lowercase_table = _character_tables()
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.codes = lowercase_table[code_points] if lower else code_points
        self.kinds = class_table[code_points]
        self.starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.count = len(texts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(self.count), np.diff(np.searchsorted(positions, self.starts))
        )

    def totals(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.starts[:-1], dtype=np.int32)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of letters and digits."""
        return runs(self.kinds <= CharClass.DIGIT.value)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a position-independent 64-bit hash of each span's characters."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        terms = _powers(_HASH_BASE, len(self.codes) + 1)
        terms[1:] *= self.codes
        return np.cumsum(terms, out=terms), _powers(
            pow(_HASH_BASE, -1, 2**64), len(self.codes)
        )


class HashSet:
    """A sorted set of 64-bit hashes, with a bitmap prefilter for fast negative lookups."""

    _SHIFT = 44

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._likely = np.zeros(1 << (64 - self._SHIFT), bool)
        self._likely[self.hashes >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and their corresponding indices in the set."""
        candidates = np.flatnonzero(
            self._likely[(hashes >> self._SHIFT).view(np.int64)]
        )
        set_indices = np.searchsorted(self.hashes[:-1], hashes[candidates])
        is_member = self.hashes[set_indices] == hashes[candidates]
        return candidates[is_member], set_indices[is_member]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def shingles(
    hashes: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first word index of every ``width``-word shingle within a single text."""
    count = max(len(hashes) - width + 1, 0)
    shingle_hashes = hashes[:count]
    for offset in range(1, width):
        shingle_hashes = (
            shingle_hashes * np.uint64(_HASH_BASE) + hashes[offset : offset + count]
        )
    starts = np.flatnonzero(text_ids[:count] == text_ids[width - 1 :])
    return mix64(shingle_hashes[starts]), starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> 32)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = list(map(chr, range(_CODE_POINT_LIMIT)))
    class_table = np.full(sys.maxunicode + 1, CharClass.SYMBOL, np.uint8)
    lowercase_table = np.arange(sys.maxunicode + 1, dtype="<u4")
    class_table[:_CODE_POINT_LIMIT] = bytearray(map(_classify_char, characters))
    lowercase_table[:_CODE_POINT_LIMIT] = [
        ord(character.lower()[0]) for character in characters
    ]
    return class_table, lowercase_table


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category[0] == "L":
        return CharClass.UPPER if category == "Lu" else CharClass.LOWER
    if category[0] in "MN":
        return CharClass.MARK if category[0] == "M" else CharClass.DIGIT
    if character.isspace():
        return CharClass.SPACE
    return (
        CharClass.PUNCTUATION
        if character in ".,;:!?'\"()-’“”«»…。，、！？"
        else CharClass.SYMBOL
    )
