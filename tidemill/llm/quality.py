"""Text quality scoring with an additive model over language-agnostic features that need no word lists."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.additive_model import AdditiveModel
from tidemill.llm.documents import labelled_sample
from tidemill.llm.text_block import CharClass, TextBlock, runs, shingles
from tidemill.llm.workers import list_array, map_texts

MIN_QUALITY = 0.3

FEATURES = (
    "log_words",
    "word_length",
    "line_words",
    "letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "words_starting_with_letter",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
    "punctuated_lines",
)

# Number of hash bits packed into the low bits of a sort key. The high bits store the text index.
_HASH_BITS = 44


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality from 0 to 1. Each text is scored independently and without truncation.

    Null is treated as an empty text, whose features are all zero. Identical texts get identical scores.
    No other column is read, so ids may be null or duplicated. Empty input returns no rows.
    """

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        pair_count: int = 8,
        rounds: int = 40,
    ) -> QualityClassifier:
        """Train on the documents that have a row in ``labels`` (``doc_id, label``; 1 means high quality).

        Executors extract features from a sample of at most ``max_examples`` (see ``labelled_sample``), and
        only features and labels are collected to the driver. Unless both classes are present, every text
        gets the same score: the smoothed positive rate, or 0.5 if there are no examples.
        """
        vectors = map_texts(F.col("text"), _feature_lists, "array<double>").alias(
            "vector"
        )
        sample = (
            labelled_sample(docs, labels, max_examples)
            .select(vectors, "label")
            .toArrow()
        )
        features = (
            sample["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        targets = sample["label"].to_numpy()
        # Sort for determinism: floating-point sums depend on row order, which depends on partitioning.
        order = np.lexsort([targets, *features.T])
        return cls(
            AdditiveModel.fit(features[order], targets[order], pair_count, rounds)
        )

    def score(self, text: Column) -> Column:
        return map_texts(
            text,
            lambda texts: pa.array(self.model.predict(extract_features(texts))),
            "double",
        )

    def keep_good(self, docs: DataFrame, min_score: float = MIN_QUALITY) -> DataFrame:
        """Filter to rows scoring at least ``min_score``. Rows are scored independently and columns are unchanged."""
        return docs.filter(self.score(F.col("text")) >= min_score)

    def explain(self, text: str) -> dict[str, float]:
        """Return the log-odds contribution of each feature and feature pair for one text, most negative first."""
        row = extract_features([text])
        contributions = {
            " x ".join(FEATURES[i] for i in term.features): term.contribution(row)
            for term in self.model.terms
        }
        return {
            name: float(contributions[name][0])
            for name in sorted(contributions, key=contributions.get)
        }


def extract_features(texts: list[str]) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Most are fractions of its non-whitespace characters, words or lines."""
    block = TextBlock(texts)
    char_counts = {
        kind: block.totals(block.kinds == kind.value)
        for kind in CharClass
        if kind is not CharClass.SPACE
    }
    n_visible = sum(char_counts.values())
    n_letters = (
        char_counts[CharClass.LOWER]
        + char_counts[CharClass.UPPER]
        + char_counts[CharClass.MARK]
    )

    def count_by_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=block.count)

    starts, ends = runs(block.kinds != CharClass.SPACE.value)
    text_ids = block.owners(starts)
    hashes = block.hashes(starts, ends)
    n_words = count_by_text(text_ids)
    starts_with_letter = block.kinds[starts] <= CharClass.UPPER.value
    n_distinct_words, top_word_freq = _repetition_stats(hashes, text_ids, block.count)
    trigram_hashes, trigram_starts = shingles(hashes, text_ids, 3)
    n_trigrams = count_by_text(text_ids[trigram_starts])

    line_starts, line_ends = runs(
        (block.codes != ord("\n")) & (block.codes != ord("\r"))
    )
    line_text_ids = block.owners(line_starts)
    line_hashes = block.hashes(line_starts, line_ends)
    n_lines = count_by_text(line_text_ids)

    ratios = {
        "log_words": (np.log1p(n_words), 1),
        "word_length": (n_visible, n_words),
        "line_words": (n_words, n_lines),
        "letters": (n_letters, n_visible),
        "capitals": (char_counts[CharClass.UPPER], n_letters),
        "digits": (char_counts[CharClass.DIGIT], n_visible),
        "punctuation": (char_counts[CharClass.PUNCTUATION], n_visible),
        "symbols": (char_counts[CharClass.SYMBOL], n_visible),
        "short_words": (
            count_by_text(text_ids[starts_with_letter & (ends - starts <= 3)]),
            n_words,
        ),
        "words_starting_with_letter": (
            count_by_text(text_ids[starts_with_letter]),
            n_words,
        ),
        "distinct_words": (n_distinct_words, n_words),
        "top_word": (top_word_freq, n_words),
        "doubled_words": (
            count_by_text(
                text_ids[1:][
                    (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
                ]
            ),
            n_words,
        ),
        "repeated_trigrams": (
            n_trigrams
            - _repetition_stats(trigram_hashes, text_ids[trigram_starts], block.count)[
                0
            ],
            n_trigrams,
        ),
        "repeated_lines": (
            n_lines - _repetition_stats(line_hashes, line_text_ids, block.count)[0],
            n_lines,
        ),
        "punctuated_lines": (
            count_by_text(
                line_text_ids[block.kinds[line_ends - 1] == CharClass.PUNCTUATION.value]
            ),
            n_lines,
        ),
    }
    return np.column_stack(
        [
            numerator / np.maximum(denominator, 1)
            for numerator, denominator in map(ratios.get, FEATURES)
        ]
    )


def _repetition_stats(
    hashes: np.ndarray, text_ids: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and the frequency of its most common hash."""
    keys, counts = np.unique(
        (text_ids << _HASH_BITS) | (hashes >> (64 - _HASH_BITS)).view(np.int64),
        return_counts=True,
    )
    max_counts = np.zeros(text_count, np.int64)
    np.maximum.at(max_counts, keys >> _HASH_BITS, counts)
    return np.bincount(keys >> _HASH_BITS, minlength=text_count), max_counts


def _feature_lists(texts: list[str]) -> pa.Array:
    return list_array(extract_features(texts).ravel(), [len(FEATURES)] * len(texts))
