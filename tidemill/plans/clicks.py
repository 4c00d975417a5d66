"""Plans for the clickstream topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import tokens, words
from tidemill.functions.times import MINUTE
from tidemill.operators.logs import PARTITION_KEYS
from tidemill.operators.sessions import purchase_funnel
from tidemill.sources.replay import Replay
from tidemill.sources.tables import read_table, stream_table
from tidemill.storage import new_work_folder
from tidemill.streaming.clicks import (
    ClickCounts,
    ClickReach,
    ClickSessions,
    ClickstreamWordCount,
    HeavyTokens,
    RunningCounts,
)
from tidemill.streaming.resume import ResumedFromCommits


def _stream_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "click_messages")


def clickstream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offsets, storing messages, offset ranges and per-batch word counts."""
    job = ClickstreamWordCount(spark, new_work_folder(spark, "clickstream"))
    job.drain(_stream_clicks(spark, data_dir))
    return job.counts.read()


def clickstream_resume_from_commits(
    spark: SparkSession, data_dir: str, group_id: str = "click_counter"
) -> DataFrame:
    """Resume the click job from a consumer group's committed offsets and report what it consumed per partition."""
    job = ClickstreamWordCount(spark, new_work_folder(spark, "clickstream"))
    resumed_job = ResumedFromCommits(
        job, group_id, read_table(spark, data_dir, "offset_commits")
    )
    resumed_job.drain(_stream_clicks(spark, data_dir))

    read_stats = (
        job.messages.read()
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.min("msg_offset").alias("from_offset"),
            (F.max("msg_offset") + 1).alias("until_offset"),
            F.count("*").alias("messages"),
            F.sum(F.array_size(tokens(F.col("msg_value")))).alias("tokens"),
        )
    )
    start_offsets = resumed_job.start_commits.select(
        *PARTITION_KEYS, "committed_offset"
    )
    partitions = (
        read_table(spark, data_dir, "click_messages").select(*PARTITION_KEYS).distinct()
    )
    return (
        partitions.join(start_offsets, PARTITION_KEYS, "left")
        .join(read_stats, PARTITION_KEYS, "left")
        .fillna(0, ["messages", "tokens"])
    )


def click_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts across batches, stopping and restarting the job halfway through."""
    work_dir = new_work_folder(spark, "running-counts")
    with Replay.in_halves(
        read_table(spark, data_dir, "click_messages").select("arrived_at", "msg_value")
    ) as replay:
        while replay.deliver():
            job = RunningCounts(spark, work_dir)
            job.drain(replay.stream())
    return job.by_batch()


def click_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over a one-minute window that slides every ten seconds."""
    job = ClickCounts(spark, new_work_folder(spark, "sliding-counts"))
    job.drain(_stream_clicks(spark, data_dir))
    return job.sliding(MINUTE)


def click_trending_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words whose counts increased most between consecutive ten-minute windows."""
    job = ClickCounts(
        spark, new_work_folder(spark, "trending-words"), 10 * MINUTE, cut=words
    )
    job.drain(_stream_clicks(spark, data_dir))
    return job.trending(10)


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize clicks by visitor, ending a session after more than 30 minutes of inactivity."""
    job = ClickSessions(spark, new_work_folder(spark, "sessions"))
    job.drain(_stream_clicks(spark, data_dir))
    return job.sessions()


def click_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per hour and how many reached each funnel stage in order: view, cart, purchase."""
    return purchase_funnel(read_table(spark, data_dir, "click_messages"), 30 * MINUTE)


def click_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and words per hour, and overall by merging the hourly sketches."""
    job = ClickReach(spark, new_work_folder(spark, "reach"))
    job.drain(_stream_clicks(spark, data_dir))
    return job.estimates()


def click_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's most frequent words (heavy hitters), tracked in a fixed-size summary."""
    job = HeavyTokens(spark, new_work_folder(spark, "heavy-words"))
    job.drain(_stream_clicks(spark, data_dir))
    return job.heavy_tokens()
