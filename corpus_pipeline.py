"""Corpus preprocessing pipeline: quality filter, line dedup, near dedup, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir``
is the data directory containing ``documents``, ``labels`` and ``benchmark``. Every stage except the last
preserves its input columns, including extra columns of any name. In all stages, null text is treated as
empty, long text is not truncated, ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import bpe
from tidemill.llm.decontamination import drop_contaminated
from tidemill.llm.documents import temp_column_name
from tidemill.llm.line_dedup import delete_repeated_runs
from tidemill.llm.queries import (
    read_corpus_table,
    load_multilingual_vocabulary,
    fit_quality_classifier,
)
from tidemill.llm.simhash import drop_near_duplicates
from tidemill.llm.stages import StageResult, files_digest, run_stages
from tidemill.session import build_session
from tidemill.storage import new_work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring below 0.3, using a classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored independently, so duplicates are all kept or all dropped. Without labels, all rows are kept.
    """
    return fit_quality_classifier(spark, sf_dir).keep_good(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and drop rows that become blank as a result.

    Updates ``n_chars``, if present, to match the new text. Rows with the same id and text are treated as one
    document and get the same edits; the next stage deduplicates them.
    """
    deleted_count_col = temp_column_name(docs)
    has_deletions = F.col(deleted_count_col) > 0
    deduped_df = delete_repeated_runs(docs, count_as=deleted_count_col).filter(
        ~has_deletions | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(has_deletions, length).otherwise(F.col("n_chars"))
        )
    return deduped_df.drop(deleted_count_col)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 2), keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows, including duplicates, with at least 5% of their words covered by benchmark 13-grams."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, ids, n_tokens, decoded_sha256``. The digest allows a round-trip check."""
    return bpe.encode(docs, load_multilingual_vocabulary(), round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_overlap),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to shared storage as Parquet and read back."""
    *_, final_result = run_pipeline(spark, sf_dir, new_work_folder(spark, "corpus"))
    return final_result.rows


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> Iterator[StageResult]:
    """Yield each stage's result as it is written to ``output_dir``, reusing stages already run on the same files."""
    docs, *other_inputs = (
        read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    return run_stages(
        STAGES, docs, sf_dir, output_dir, files_digest(docs, *other_inputs)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and turn it into token ids."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "folder",
        help="where each stage stores its result; name it again to resume a run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    for result in run_pipeline(spark, args.data, args.folder):
        status = "reused" if result.reused else "stored"
        print(
            f"{result.name}: {result.rows.count()} documents {status} in {result.path}",
            flush=True,
        )


if __name__ == "__main__":
    main()
