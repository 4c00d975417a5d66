"""A byte-level BPE vocabulary and the codec that tasks use to encode and decode text."""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tidemill.llm.text_block import HashSet, mix64
from tidemill.llm.workers import list_array

# GPT-2's pre-tokeniser: contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SHORT_PIECE_LIMIT = 128
_EMPTY = -1
_NO_MERGE = 2**31 - 1


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks and the pre-tokeniser pattern that splits text into pieces.

    Each line of ``rank_lines`` holds a base64-encoded token and its rank, which is also its id.
    The pattern's matches must cover any input completely, and it must not use lookbehind.
    """

    rank_lines: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a ``.tiktoken`` file. Its content is sent to the executors, so they need no access to the file."""
        return cls(Path(path).read_bytes(), pattern)

    def codec(self) -> Codec:
        return _get_codec(self)


class Codec:
    """Splits, encodes and decodes a block of texts.

    A piece found in the vocabulary is encoded as a single token. Any other piece is split into bytes, then
    the adjacent pair forming the lowest-rank token is merged, leftmost first, until no merge applies.
    """

    def __init__(self, vocabulary: Vocabulary):
        fields = vocabulary.rank_lines.split()
        ranks = self._ranks = dict(
            zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.split = regex.compile(vocabulary.pattern).findall

        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = HashSet(_pair_keys(left_ids, right_ids))
        self._merged = merged_ids[np.argsort(_pair_keys(left_ids, right_ids))]

    def encode(self, texts: Iterable[list[str]]) -> pa.Array:
        """Return the token ids of each text, given as a list of pieces. Each distinct piece is encoded once."""
        pieces = pa.array(texts, pa.list_(pa.string()))
        dict_encoded = pieces.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(ids.flatten()), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.Array:
        """Encode pieces using one id slot per byte. A merged token occupies its first slot and clears the rest."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = np.cumsum(lengths) - lengths
        piece_indices = np.repeat(np.arange(len(pieces)), lengths)
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2], np.uint8, len(piece_indices))
        ]
        exact_ids = pc.index_in(pieces, self._tokens).fill_null(_EMPTY).to_numpy()
        is_short = ((exact_ids == _EMPTY) & (lengths <= _SHORT_PIECE_LIMIT))[
            piece_indices
        ]

        ids[~is_short] = _EMPTY
        ids[starts[exact_ids != _EMPTY]] = exact_ids[exact_ids != _EMPTY]
        self._merge_side_by_side(ids, np.flatnonzero(is_short), piece_indices[is_short])
        for long_index in np.flatnonzero(
            (exact_ids == _EMPTY) & (lengths > _SHORT_PIECE_LIMIT)
        ):
            merged_ids = self._merge_by_heap(pieces[long_index].as_py())
            ids[starts[long_index] : starts[long_index] + len(merged_ids)] = merged_ids
        filled = np.flatnonzero(ids != _EMPTY)
        return list_array(
            ids[filled].astype(np.int32),
            np.bincount(piece_indices[filled], minlength=len(pieces)),
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, slots: np.ndarray, piece_indices: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges in place, one merge per unfinished piece in each iteration."""
        pair_ranks, stale = np.empty(len(slots), np.int64), np.arange(len(slots))
        while slots.size:
            is_last = np.append(piece_indices[1:] != piece_indices[:-1], True)
            pair_ranks[stale], stale = _NO_MERGE, stale[~is_last[stale]]
            hits, pair_indices = self._pairs.find(
                _pair_keys(ids[slots[stale]], ids[slots[stale + 1]])
            )
            pair_ranks[stale[hits]] = self._merged[pair_indices]

            piece_starts = np.flatnonzero(np.roll(is_last, 1))
            best_merges = np.minimum.reduceat(
                (pair_ranks << 32) | np.arange(len(slots)), piece_starts
            )
            has_merge = (best_merges >> 32) < _NO_MERGE
            merge_pos = best_merges[has_merge] & 0xFFFFFFFF
            ids[slots[merge_pos]], ids[slots[merge_pos + 1]] = (
                pair_ranks[merge_pos],
                _EMPTY,
            )
            pair_ranks[merge_pos] = pair_ranks[merge_pos - 1] = _EMPTY

            is_active = np.repeat(has_merge, np.diff(piece_starts, append=len(slots)))
            is_active[merge_pos + 1] = False
            slots, piece_indices, pair_ranks = (
                values[np.flatnonzero(is_active)]
                for values in (slots, piece_indices, pair_ranks)
            )
            stale = np.flatnonzero(pair_ranks == _EMPTY)

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Apply the same merges to one long piece in O(n log n), where the vectorized loop would take O(n^2)."""
        get_rank, size = self._ranks.get, len(piece)
        # ``ends`` maps a part's start offset to its end, and ``starts`` the reverse. An end of 0 marks a removed part.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start > 0 and (rank := get_rank(piece[starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [
            get_rank(piece[start:end]) for start, end in enumerate(ends[:size]) if end
        ]


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return mix64(((left_ids << 32) | right_ids).view(np.uint64))


@lru_cache(maxsize=2)
def _get_codec(vocabulary: Vocabulary) -> Codec:
    return Codec(vocabulary)
