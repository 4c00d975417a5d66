"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language sample. The more similar the two
are, the longer and fewer the phrases: the phrase count times the log of the sample length estimates the
cross entropy. A suffix automaton built from the sample finds the phrases in one transition per byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text_block import CharClass, TextBlock
from tidemill.llm.workers import map_texts
from tidemill.operators.merging import top_n_by_key

UNDETERMINED = "und"

_PASSAGE_CHARS = 256

# Texts are split into segments of this many bytes for vectorized parsing. Each segment starts a new phrase.
SEGMENT_BYTES = 512
_BLOCK_BYTES = 1 << 21
_PADDING = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Identifies languages from a normalised text sample of each. Executors build the automata locally."""

    samples: Mapping[str, bytes]

    @classmethod
    def fit(
        cls, docs: DataFrame, passages_per_language: int = 256, max_languages: int = 64
    ) -> LanguageIdentifier:
        """Fit on ``text`` and ``lang``, using ``doc_id`` only for sampling.

        Each language's sample has at most ``passages_per_language`` passages of 256 characters, selected by
        hash from anywhere in its texts; duplicate passages count once. With the defaults, each automaton uses
        about 20 MB per worker, and exceeding ``max_languages`` raises ``ValueError``. Rows with a null language
        or no letters are skipped, and other columns are ignored.
        """
        labelled = docs.filter(F.col("lang").isNotNull())
        if labelled.select("lang").distinct().count() > max_languages:
            raise ValueError(f"the documents have more than {max_languages} languages")
        split_docs = labelled.select(
            "doc_id",
            "lang",
            map_texts(F.col("text"), _split_passages, "array<string>").alias(
                "passages"
            ),
        )
        passages = split_docs.select(
            "doc_id", "lang", F.posexplode_outer("passages").alias("place", "passage")
        )
        candidates = passages.filter(F.col("passage").rlike(r"\p{L}")).select(
            "lang", "passage", F.xxhash64("doc_id", "place", "passage").alias("lot")
        )
        passages_by_lang = defaultdict(dict)
        for row in sorted(
            top_n_by_key(candidates, ["lang"], ["lot"], passages_per_language).collect()
        ):
            passages_by_lang[str(row.lang)][row.passage] = None
        return cls(
            {
                lang: sample
                for lang, texts in passages_by_lang.items()
                if (sample := b"".join(normalise(list(texts))))
            }
        )

    def identify(self, text: Column) -> Column:
        """Return a struct of the ``lang`` with the lowest normalised phrase count for the full text, and its ``score``.

        The score is that language's softmax probability over the negated counts. Ties go to the first name.
        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no samples.
        Rows are scored independently and no other column is read, so duplicate rows and empty input are fine.
        """
        return map_texts(
            text, self._identify, "lang string, score double", _BLOCK_BYTES
        )

    def phrase_counts(self, texts: list[str]) -> np.ndarray:
        """Return phrase counts with one row per language, in ``samples`` order, and one column per text."""
        normalised = normalise(texts)
        segment_counts = [-(-len(text) // SEGMENT_BYTES) for text in normalised]
        padded = (
            text + bytes([_PADDING]) * (-len(text) % SEGMENT_BYTES)
            for text in normalised
        )
        byte_matrix = (
            np.frombuffer(b"".join(padded), np.uint8)
            .reshape(-1, SEGMENT_BYTES)
            .T.copy()
        )
        text_indices = np.repeat(np.arange(len(texts)), segment_counts)
        automata = _build_automata(tuple(self.samples.values()))
        return np.array(
            [
                np.bincount(
                    text_indices, automaton.count_phrases(byte_matrix), len(texts)
                )
                for automaton in automata
            ]
        )

    def _identify(self, texts: list[str]) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.samples:
            scale = np.log([len(sample) for sample in self.samples.values()])
            costs = self.phrase_counts(texts) * (scale / scale.max())[:, None]
            has_letters = costs[0] > 0
            langs[has_letters] = np.array(list(self.samples), object)[
                costs.argmin(axis=0)[has_letters]
            ]
            scores[has_letters] = (
                1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)[has_letters]
            )
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def normalise(texts: list[str]) -> list[bytes]:
    """Encode each text as lowercase UTF-8 words, each followed by one space. Texts with no letters become empty."""
    block = TextBlock(texts, lower=True)
    in_word = block.kinds <= CharClass.MARK.value
    keep_mask = in_word | np.append(False, in_word[:-1])
    joined = (
        np.where(in_word, block.codes, ord(" "))[keep_mask]
        .tobytes()
        .decode("utf-32-le")
    )
    sizes = block.totals(keep_mask)
    has_letters = block.totals(block.kinds <= CharClass.UPPER.value) > 0
    spans = zip(
        (np.cumsum(sizes) - sizes).tolist(), (sizes * has_letters).tolist(), strict=True
    )
    return [joined[start : start + size].encode() for start, size in spans]


class SuffixAutomaton:
    """Matches any substring of a sample, starting a new phrase at each byte that cannot extend the match."""

    def __init__(self, sample: bytes):
        alphabet = [_PADDING, *sorted(set(sample))]
        self._symbols = np.full(256, len(alphabet), np.uint8)
        self._symbols[alphabet] = range(len(alphabet))
        transitions = _build_transitions(
            self._symbols[np.frombuffer(sample, np.uint8)].tolist(), len(alphabet) + 1
        )

        # The last state has no transitions. Parsing starts there and returns there after an unknown byte.
        reset_state = len(transitions) - 1
        num_symbols = transitions.shape[1]
        is_mismatch = transitions < 0
        np.copyto(
            transitions,
            np.where(is_mismatch[0], reset_state, transitions[0]),
            where=is_mismatch,
        )
        is_mismatch[:, 0] = False
        # Encode each entry as twice the next state's row offset, plus 1 if the transition starts a phrase.
        transitions *= 2 * num_symbols
        transitions += is_mismatch
        self._table = transitions.ravel()
        self._start = reset_state * num_symbols

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of ``byte_matrix``, advancing all columns one row at a time."""
        states = np.full(byte_matrix.shape[1], self._start, np.int32)
        counts = np.zeros(byte_matrix.shape[1], np.int32)
        for row in byte_matrix:
            entries = self._table.take(states + self._symbols.take(row))
            counts += entries & 1
            states = entries >> 1
        return counts


def _build_transitions(symbols: list[int], num_symbols: int) -> np.ndarray:
    """Build the transition table online (Blumer et al.): one row per state plus a spare, with -1 for no transition."""
    table = np.full((2 * len(symbols) + 2, num_symbols), -1, np.int32)
    transitions = memoryview(table)
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(suffix_links)
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and transitions[state, symbol] < 0:
            transitions[state, symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state, symbol]
        if depths[target] > depths[state] + 1:
            clone = len(suffix_links)
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            table[clone] = table[target]
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state, symbol] == target:
                transitions[state, symbol], state = clone, suffix_links[state]
    return table[: len(suffix_links) + 1].copy()


@lru_cache(maxsize=1)
def _build_automata(samples: tuple[bytes, ...]) -> list[SuffixAutomaton]:
    return [SuffixAutomaton(sample) for sample in samples]


def _split_passages(texts: list[str]) -> pa.Array:
    passages = [
        [
            text[start : start + _PASSAGE_CHARS]
            for start in range(0, len(text), _PASSAGE_CHARS)
        ]
        for text in texts
    ]
    return pa.array(passages, pa.list_(pa.string()))
