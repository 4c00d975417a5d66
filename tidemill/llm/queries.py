"""Queries that run each operator with its production parameters on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text). Each query returns a report with one row
per document. Large outputs are replaced by digests so that runs are easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import bpe
from tidemill.llm.chats import format_chats
from tidemill.llm.decontamination import detect_contamination
from tidemill.llm.exact_dedup import exact_duplicates
from tidemill.llm.language_id import LanguageIdentifier
from tidemill.llm.licenses import LicenseScanner
from tidemill.llm.line_dedup import delete_repeated_runs
from tidemill.llm.quality import MIN_QUALITY, QualityClassifier
from tidemill.llm.simhash import near_duplicates
from tidemill.llm.toxicity import ToxicityClassifier
from tidemill.llm.vocabulary import Vocabulary
from tidemill.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7

# Predicates selecting each model's holdout set, which is excluded from training and used for evaluation.
_HELD_OUT_FOR_QUALITY = "crc32(CAST(doc_id AS string)) % 5 <=> 0"
_HELD_OUT_FOR_LANGUAGE = _HELD_OUT_FOR_TOXICITY = (
    "crc32(CAST(doc_id AS string)) % 3 <=> 1"
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        / "byte_bpe_multi_50k.tiktoken"
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    labels = _training_labels(spark, data_dir, "quality", _HELD_OUT_FOR_QUALITY)
    return QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count, with digests of its token ids and decoded bytes."""
    return bpe.encode(
        read_corpus_table(spark, data_dir, "documents"),
        load_multilingual_vocabulary(),
        round_trip=True,
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _list_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality score and predicted label. A fifth of the labels are held out."""
    score = fit_quality_classifier(spark, data_dir).score(F.col("text"))
    return _predict_labels(
        read_corpus_table(spark, data_dir, "documents"),
        _HELD_OUT_FOR_QUALITY,
        score,
        MIN_QUALITY,
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a model trained on two thirds of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", F.expr(_HELD_OUT_FOR_LANGUAGE).alias("held_out")
    )
    predictions = docs.withColumn(
        "guess",
        LanguageIdentifier.fit(docs.filter("NOT held_out")).identify(F.col("text")),
    )
    return predictions.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity score and predicted label. A third of the labels are held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = ToxicityClassifier.fit(
        docs, _training_labels(spark, data_dir, "toxic", _HELD_OUT_FOR_TOXICITY)
    )
    return _predict_labels(
        docs,
        _HELD_OUT_FOR_TOXICITY,
        classifier.score(F.col("text")),
        TOXICITY_THRESHOLD,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, except blank runs and coincidental repeats."""
    return delete_repeated_runs(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (Hamming distance up to 2)."""
    groups = near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id",
        hex_fingerprint.alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are a prefix of another."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark, flagging 5% or more as contaminated."""
    overlap = detect_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        _list_digest(item_ids).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of common licences in each text, with their locations."""
    return LicenseScanner().scan(read_corpus_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the latest document (largest id) in each group as kept."""
    return exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_expr: str
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~F.expr(holdout_expr))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predict_labels(
    docs: DataFrame, holdout_expr: str, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", F.expr(holdout_expr).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)
