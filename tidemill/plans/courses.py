"""Plans for the text files of course names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import tokens, words
from tidemill.functions.times import batch_start
from tidemill.operators.itemsets import find_frequent_itemsets
from tidemill.operators.merging import sum_by_key
from tidemill.operators.tokens import count_tokens, top_tokens
from tidemill.plans.schedule import (
    BATCH_SECONDS,
    JOBS_RESTARTED,
    JOBS_STARTED,
    JOBS_STOPPED,
)
from tidemill.sources.replay import TextReplay
from tidemill.sources.tables import read_table
from tidemill.sources.text_files import read_text_folder, write_text_folder
from tidemill.storage import new_work_folder
from tidemill.streaming.word_counts import PREVIEW_ROWS, FileWordCount, NewFileWordCount


def file_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored lines into a watched directory and count course names per batch."""
    job = FileWordCount(spark, new_work_folder(spark, "file-word-count"))
    with TextReplay(read_table(spark, data_dir, "course_lines"), cuts=[]) as replay:
        replay.deliver()
        job.drain(replay.stream())
    return job.counts.read()


def file_word_count_restart(
    spark: SparkSession,
    data_dir: str,
    started: datetime = JOBS_STARTED,
    stopped: datetime = JOBS_STOPPED,
    restarted: datetime = JOBS_RESTARTED,
) -> DataFrame:
    """Run the file word count twice, ignoring files older than its first start, and return the counts per run."""
    work_dir = new_work_folder(spark, "file-word-count")
    with TextReplay(
        read_table(spark, data_dir, "course_lines"), cuts=[stopped]
    ) as replay:
        for start_time in (started, restarted):
            replay.deliver()
            job = NewFileWordCount(spark, work_dir, started_at=start_time)
            job.drain(replay.stream())
    return sum_by_key(job.counts.read().drop("batch_start"), ["run_no", "coursename"])


def text_folder_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored lines to plain text files and count their course names in a single batch."""
    text_dir = new_work_folder(spark, "course-files")
    write_text_folder(read_table(spark, data_dir, "course_lines"), text_dir)
    return count_folder(spark, text_dir)


def count_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Count the course names in a directory of plain text files using a batch read."""
    return count_tokens(
        read_text_folder(spark, folder), tokens(F.col("line_text")), name="coursename"
    )


def token_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent course names in each batch."""
    lines = read_table(spark, data_dir, "course_lines")
    batch_col = batch_start(BATCH_SECONDS["course_lines"])
    counts = count_tokens(lines, tokens(F.col("line_text")), [batch_col], "coursename")
    return top_tokens(counts, PREVIEW_ROWS, "coursename")


def course_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three course names, treating each line as a basket."""
    lines = read_table(spark, data_dir, "course_lines").select("line_text")
    return find_frequent_itemsets(lines, words(F.col("line_text"))).select(
        F.array_join("items", " ").alias("courses"),
        F.array_size("items").alias("set_size"),
        "baskets",
        "support",
    )
