"""A toxicity classifier regularized against identity-term bias.

Abusive text often names its target, so a naive classifier learns to flag identity terms themselves. Each labelled
sentence containing an identity term is paired with copies that substitute other terms, and training penalizes any
difference between their scores (counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.documents import labelled_sample
from tidemill.llm.identity_terms import IDENTITY_FAMILIES, IdentitySwapper
from tidemill.llm.noisy_or import fit_noisy_or, probability
from tidemill.llm.text_block import HashSet, TextBlock, mix64, shingles
from tidemill.llm.workers import list_array, map_texts
from tidemill.operators.sieves import bloom_prefilter
from tidemill.storage import Materializer, scratch_tables

# Word prefix lengths used as stems, so unseen inflections share features with the forms seen in training.
_STEM_LENGTHS = range(3, 8)

# G-test critical value for a feature's association with the toxic label at the 0.1% significance level.
_G_TEST_THRESHOLD = 10.83
_SWAPS_PER_SENTENCE = 4
_COPY_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityClassifier:
    """A noisy-OR model over binary document-level features (``cues``): hashed words, stems and bigrams.

    Weights are non-negative and each feature counts once, so surrounding benign text cannot dilute the score.
    Texts with no matching features, including null and empty ones, get the baseline score from ``leak``.
    Scoring is deterministic, per row and reads only the text column, so null or duplicate ids and empty
    tables are supported.
    """

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_cues: int = 2_048,
        fairness: float = 100.0,
        identities: Sequence[str] = IDENTITY_FAMILIES,
    ) -> ToxicityClassifier:
        """Train on the documents that have a row in ``labels`` (``doc_id, label``; 1 is toxic).

        ``max_examples`` caps both the documents sampled (see ``labelled_sample``) and the sentences used for
        counterfactuals. The top ``max_cues`` features are selected on the executors, and each example is
        collected as feature indices rather than text. ``fairness`` weights the penalty on the squared change
        in evidence under an identity swap: by default a change of 0.1 adds about as much loss as one uncertain
        example, and 0 disables the penalty. Unless both classes are present, the model predicts the smoothed
        fraction of toxic examples for every text.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            sample = materialize(
                _deduplicate_sample(labelled_sample(docs, labels, max_examples))
            )
            cues = _select_features(sample, max_cues, materialize)
            encode = partial(
                map_texts,
                work=partial(_feature_index_lists, cues),
                result_type="array<int>",
            )
            examples = sample.select(
                encode(F.col("text")).alias("cues"),
                "label",
                F.xxhash64("text").alias("order"),
            )
            swaps = _counterfactuals(
                sample, IdentitySwapper(identities), max_examples, materialize
            )
            feature_cols = (
                encode(F.col(col_name)).alias(col_name) for col_name in swaps.columns
            )
            pairs = swaps.select(
                *feature_cols, F.xxhash64(*swaps.columns).alias("order")
            )
            examples, pairs = (
                df.toArrow().sort_by("order") for df in (examples, pairs)
            )
        weights, leak = fit_noisy_or(
            examples["cues"],
            examples["label"].to_numpy(),
            pairs["original"],
            pairs["swapped"],
            len(cues),
            fairness,
        )
        return cls(cues[weights > 0], weights[weights > 0], leak)

    def score(self, text: Column) -> Column:
        """Return a column with the probability that each text is toxic."""
        return map_texts(text, lambda texts: pa.array(self.predict(texts)), "double")

    def predict(self, texts: list[str]) -> np.ndarray:
        text_idx, feature_idx = _match_features(self.cues, texts)
        return probability(
            self.leak + np.bincount(text_idx, self.weights[feature_idx], len(texts))
        )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash value, removing exact duplicates and most near-duplicates.

    Otherwise every rare word in a heavily reposted toxic message would appear strongly predictive.
    """

    def compute_min_hashes(texts: list[str]) -> pa.Array:
        block = TextBlock(texts, lower=True)
        starts, ends = block.words()
        text_idx = block.owners(starts)
        hashes, shingle_starts = shingles(
            block.hashes(starts, ends), text_idx, _COPY_SHINGLE_WORDS
        )
        min_hashes = block.hashes(block.starts[:-1], block.starts[1:])
        np.minimum.at(min_hashes, text_idx[shingle_starts], hashes)
        return pa.array(min_hashes.view(np.int64))

    hashed_df = sample.withColumn(
        "least", map_texts(F.col("text"), compute_min_hashes, "bigint")
    )
    return (
        hashed_df.groupBy("least", "label")
        .agg(F.min("text").alias("text"))
        .drop("least")
    )


def _select_features(
    sample: DataFrame, max_features: int, materialize: Materializer
) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with the toxic label by the G-test."""
    sizes = dict(sample.groupBy("label").count().collect())
    if len(sizes) < 2:
        return np.empty(0, np.uint64)

    def explode_features(label: int) -> DataFrame:
        cues = map_texts(F.col("text"), _distinct_feature_lists, "array<bigint>")
        return sample.filter(F.col("label") == label).select(
            F.explode(cues).alias("cue")
        )

    toxic_df = materialize(
        explode_features(1)
        .groupBy("cue")
        .agg(F.count("*").alias("toxic"))
        .filter("toxic > 1")
    )
    clean_df = (
        bloom_prefilter(explode_features(0), toxic_df.select("cue"))
        .groupBy("cue")
        .agg(F.count("*").alias("clean"))
    )
    toxic = F.col("toxic")
    clean = F.zeroifnull("clean")
    total = sum(sizes.values())
    rate = (toxic + clean) / total
    cells = [(toxic, sizes[1] * rate), (clean, sizes[0] * rate)]
    cells += [
        (sizes[1] - toxic, sizes[1] * (1 - rate)),
        (sizes[0] - clean, sizes[0] * (1 - rate)),
    ]
    g_stat = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )

    candidates = toxic_df.join(clean_df, "cue", "left").filter(
        (toxic > sizes[1] * rate) & (g_stat >= _G_TEST_THRESHOLD)
    )
    top_features = (
        candidates.orderBy(g_stat.desc(), "cue")
        .limit(max_features)
        .select("cue")
        .collect()
    )
    return np.sort(
        np.array([row.cue for row in top_features], np.int64).view(np.uint64)
    )


def _counterfactuals(
    sample: DataFrame, swapper: IdentitySwapper, limit: int, materialize: Materializer
) -> DataFrame:
    """Return ``original, swapped`` pairs for at most ``limit`` distinct sentences containing an identity term."""
    sentences = sample.select(
        F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("original")
    )
    mentions = sentences.filter(
        F.exists(F.split("original", r"(?U)\W+"), lambda word: word.isin(swapper.terms))
    )
    sampled = (
        mentions.distinct().orderBy(F.xxhash64("original"), "original").limit(limit)
    )

    def swap_terms(originals: list[str]) -> pa.Array:
        return pa.array(
            [swapper.variants(text, _SWAPS_PER_SENTENCE) for text in originals],
            pa.list_(pa.string()),
        )

    return materialize(
        sampled.withColumn(
            "swapped",
            F.explode(map_texts(F.col("original"), swap_terms, "array<string>")),
        )
    )


def _hash_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence, including duplicates, as parallel arrays."""
    block = TextBlock(texts, lower=True)
    starts, ends = block.words()
    text_idx = block.owners(starts)
    word_hashes = block.hashes(starts, ends)
    bigram_hashes, bigram_starts = shingles(word_hashes, text_idx, 2)
    features = [
        (text_idx, mix64(word_hashes)),
        (text_idx[bigram_starts], bigram_hashes),
    ]
    for length in _STEM_LENGTHS:
        eligible_idx = np.flatnonzero(ends - starts >= length)
        text_idx = text_idx[eligible_idx]
        starts = starts[eligible_idx]
        ends = ends[eligible_idx]
        features.append((text_idx, block.hashes(starts, starts + length)))
    return tuple(map(np.concatenate, zip(*features, strict=True)))


def _match_features(
    cues: np.ndarray, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, index into ``cues``) matches as parallel arrays."""
    text_idx, hashes = _hash_features(texts)
    hits, feature_idx = HashSet(cues).find(hashes)
    packed_pairs = np.unique((text_idx[hits] << 32) | feature_idx)
    return packed_pairs >> 32, packed_pairs.astype(np.int32)


def _feature_index_lists(cues: np.ndarray, texts: list[str]) -> pa.Array:
    text_idx, feature_idx = _match_features(cues, texts)
    return list_array(feature_idx, np.bincount(text_idx, minlength=len(texts)))


def _distinct_feature_lists(texts: list[str]) -> pa.Array:
    text_idx, hashes = _hash_features(texts)
    split_offsets = np.cumsum(np.bincount(text_idx, minlength=len(texts)))[:-1]
    hashes_by_text = np.split(
        hashes.view(np.int64)[np.argsort(text_idx, kind="stable")], split_offsets
    )
    return pa.array(
        [np.unique(text_hashes) for text_hashes in hashes_by_text], pa.list_(pa.int64())
    )
