"""Detect license text: MinHash LSH over sliding windows finds candidate templates, verified by exact containment.

A notice is a tiny part of a document, so whole-document similarity is low. Texts are therefore scanned in
windows sized to the template length. Windows overlap by half, so one of them contains the entire notice.
This gives a lower bound on the Jaccard similarity, which determines the number of LSH bands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tidemill.llm.text_block import HashSet, TextBlock, mix64, shingles
from tidemill.llm.workers import map_texts

_ROWS_PER_BAND = 2

# A notice still fits in one window if inserted words grow it to this multiple of the template length.
_MAX_SPAN_RATIO = 1.25

_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: bigint, end: bigint>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class LicenseMatch(NamedTuple):
    """A template match. ``evidence`` is the number of template shingles found minus the number missing."""

    start: int
    end: int
    license: str
    containment: float
    evidence: int


@dataclass(frozen=True)
class LicenseScanner:
    """Finds text spans that contain at least ``min_containment`` of a template's shingles.

    A shingle is ``shingle_words`` words, or the whole template if it is shorter. LSH misses a qualifying span
    with probability at most ``miss_rate``, and every reported match is verified against the actual words.
    """

    templates: tuple[LicenseTemplate, ...] = COMMON_LICENSES
    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_containment <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and min_containment and miss_rate between 0 and 1"
            )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, licenses, matches`` for each input row, without a shuffle.

        Each match has a ``license``, a ``containment`` score and a character range ``[start, end)``.
        Overlapping matches are resolved by highest evidence, with ties broken by position and then name.
        ``licenses`` holds the sorted, distinct license names.

        Null and empty texts have no matches, and long texts are not truncated. Rows are scanned independently,
        including duplicates and rows with null ids. Other columns are ignored, and empty input returns no rows.
        """

        def scan_batch(texts: list[str]) -> pa.Array:
            return pa.array(
                [
                    [match._asdict() for match in matches]
                    for matches in self.matches(texts)
                ],
                pa.list_(_MATCH_ARROW_TYPE),
            )

        scanned = docs.select(
            "doc_id",
            map_texts(F.col("text"), scan_batch, _MATCHES_SCHEMA).alias("matches"),
        )
        return scanned.select(
            "doc_id",
            F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
            "matches",
        )

    def matches(self, texts: list[str]) -> list[list[LicenseMatch]]:
        words = _TokenizedTexts(texts)
        matches_by_text = [set() for _ in texts]
        for index in _build_band_indexes(self):
            for text_index, match in index.search(words):
                matches_by_text[text_index].add(match)
        return [_drop_overlapping_matches(matches) for matches in matches_by_text]


def band_count(similarity: float, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate of at most ``miss_rate`` at this Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**_ROWS_PER_BAND)))


class _TokenizedTexts:
    """The lowercased words of a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: list[str]):
        self._block = TextBlock(texts, lower=True)
        self._starts, self._ends = self._block.words()
        self._hashes = self._block.hashes(self._starts, self._ends)
        self._lowered = self._block.codes.tobytes().decode("utf-32-le")
        self._shingles: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.owners = self._block.owners(self._starts)

    def hashed(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        if width not in self._shingles:
            self._shingles[width] = shingles(self._hashes, self.owners, width)
        return self._shingles[width]

    def spelled(self, first_word: int, count: int, width: int) -> list[tuple[str, ...]]:
        """Return ``count`` shingles as word tuples, starting at index ``first_word``."""
        word_slice = slice(first_word, first_word + count + width - 1)
        spans = zip(
            self._starts[word_slice].tolist(),
            self._ends[word_slice].tolist(),
            strict=True,
        )
        words = [self._lowered[start:end] for start, end in spans]
        return [tuple(words[i : i + width]) for i in range(count)]

    def span(self, first_word: int, last_word: int) -> tuple[int, int]:
        text_start = self._block.starts[self.owners[first_word]]
        return int(self._starts[first_word] - text_start), int(
            self._ends[last_word] - text_start
        )


class _TemplateEntry(NamedTuple):
    license: str
    shingles: frozenset[tuple[str, ...]]
    hashes: np.ndarray


class _BandIndex:
    """LSH index of templates with the same shingle ``width`` that fit in ``stride`` shingles. Windows span two strides."""

    def __init__(
        self,
        entries: list[_TemplateEntry],
        width: int,
        stride: int,
        scanner: LicenseScanner,
    ):
        self._entries = entries
        self._width = width
        self._stride = stride
        self._needed = scanner.min_containment
        min_template_size = min(len(entry.shingles) for entry in entries)
        min_overlap = scanner.min_containment * min_template_size
        num_bands = band_count(
            min_overlap / (2 * stride + min_template_size - min_overlap),
            scanner.miss_rate,
        )
        self._multipliers = (
            np.random.default_rng(0).integers(
                2**64, size=(_ROWS_PER_BAND, num_bands), dtype=np.uint64
            )
            | 1
        )
        self._known = HashSet(np.concatenate([entry.hashes for entry in entries]))
        self._buckets = defaultdict(list)
        for entry_index, entry in enumerate(entries):
            for key in self._band_keys(entry.hashes):
                self._buckets[key].append(entry_index)

    def search(self, words: _TokenizedTexts) -> Iterator[tuple[int, LicenseMatch]]:
        hashes, shingle_starts = words.hashed(self._width)
        for start, end in self._windows(hashes, words.owners, shingle_starts):
            keys = self._buckets.keys() & self._band_keys(hashes[start:end])
            candidates = {
                entry_index for key in keys for entry_index in self._buckets[key]
            }
            window = (
                words.spelled(shingle_starts[start], end - start, self._width)
                if candidates
                else []
            )
            for entry in map(self._entries.__getitem__, candidates):
                overlap, size = entry.shingles.intersection(window), len(entry.shingles)
                if len(overlap) / size >= self._needed:
                    first_word, last_start = (
                        shingle_starts[start] + offset
                        for offset in _narrow_span(window, overlap)
                    )
                    span = words.span(first_word, last_start + self._width - 1)
                    yield words.owners[first_word], LicenseMatch(
                        *span,
                        entry.license,
                        len(overlap) / size,
                        2 * len(overlap) - size,
                    )

    def _windows(
        self, hashes: np.ndarray, text_indices: np.ndarray, shingle_starts: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the windows that need a MinHash signature. Windows with no template shingle cannot match."""
        hits, _ = self._known.find(hashes)
        if not hits.size:
            return set()
        shingle_text_indices = text_indices[shingle_starts]
        text_starts, text_ends = (
            np.searchsorted(shingle_text_indices, shingle_text_indices[hits], side)
            for side in ("left", "right")
        )
        aligned = hits - (hits - text_starts) % self._stride
        starts = np.concatenate(
            [aligned, np.maximum(aligned - self._stride, text_starts)]
        )
        return set(
            zip(
                starts.tolist(),
                np.minimum(starts + 2 * self._stride, np.tile(text_ends, 2)).tolist(),
                strict=True,
            )
        )

    def _band_keys(self, hashes: np.ndarray) -> list[int]:
        keys = np.zeros(self._multipliers.shape[1], np.uint64)
        for multipliers in self._multipliers:
            keys = mix64(keys + np.multiply.outer(hashes, multipliers).min(axis=0))
        return keys.tolist()


@lru_cache(maxsize=2)
def _build_band_indexes(scanner: LicenseScanner) -> list[_BandIndex]:
    groups = defaultdict(list)
    for template in scanner.templates:
        words = _TokenizedTexts([template.text])
        if width := min(scanner.shingle_words, len(words.owners)):
            hashes, _ = words.hashed(width)
            stride = 2 ** math.ceil(math.log2(_MAX_SPAN_RATIO * len(hashes)))
            template_shingles = frozenset(words.spelled(0, len(hashes), width))
            groups[width, stride].append(
                _TemplateEntry(template.license, template_shingles, hashes)
            )
    return [_BandIndex(entries, *shape, scanner) for shape, entries in groups.items()]


def _narrow_span(
    window: list[tuple[str, ...]], overlap: frozenset[tuple[str, ...]]
) -> tuple[int, int]:
    """Return the span covering the first or the last occurrences of the shared shingles, whichever is shorter."""
    occurrences = [
        (shingle, offset) for offset, shingle in enumerate(window) if shingle in overlap
    ]
    spans = [
        (min(offsets), max(offsets))
        for offsets in (
            dict(reversed(occurrences)).values(),
            dict(occurrences).values(),
        )
    ]
    return min(spans, key=lambda span: span[1] - span[0])


def _drop_overlapping_matches(matches: set[LicenseMatch]) -> list[LicenseMatch]:
    non_overlapping: list[LicenseMatch] = []
    for match in sorted(matches):
        if not non_overlapping or non_overlapping[-1].end <= match.start:
            non_overlapping.append(match)
        elif match.evidence > non_overlapping[-1].evidence:
            non_overlapping[-1] = match
    return non_overlapping
