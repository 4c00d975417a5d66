"""Streaming jobs for the clickstream topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import tokens, words
from tidemill.functions.times import MINUTE, batch_start
from tidemill.operators import sessions, sketches
from tidemill.operators.logs import PARTITION_KEYS, offset_ranges
from tidemill.operators.tokens import (
    count_tokens,
    trending_tokens,
    running_counts,
    sliding_counts,
)
from tidemill.sinks.console import ConsoleSink
from tidemill.sources.tables import MESSAGES_SCHEMA
from tidemill.storage import cached
from tidemill.streaming.job import StreamJob


class ClickCounts(StreamJob):
    """Writes the token counts for each batch of messages to ``counts``.

    Sliding-window counts and trending tokens are views over that table. A late message updates only
    its own batch's stored counts, and every dependent view reflects the change on its next read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_seconds: int = 10,
        cut: Callable[[Column], Column] = tokens,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.batch_seconds = batch_seconds
        self._cut = cut
        self.counts = self.summed_table(
            "counts", "batch_start timestamp, token string", "n bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("arrived_at", "msg_value")

    def count(self, messages: DataFrame) -> DataFrame:
        return count_tokens(
            messages, self._cut(F.col("msg_value")), [batch_start(self.batch_seconds)]
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self.counts.write(self.count(df), trigger_id)

    def sliding(self, window_seconds: int = MINUTE) -> DataFrame:
        return sliding_counts(self.counts.read(), window_seconds, self.batch_seconds)

    def trending(self, top_n: int = 10) -> DataFrame:
        return trending_tokens(self.counts.read(), self.batch_seconds, top_n)


class RunningCounts(ClickCounts):
    """Extends ``ClickCounts`` with a running total per token in ``totals``, which persists across restarts."""

    def __init__(self, spark: SparkSession, folder: str, batch_seconds: int = 10):
        super().__init__(spark, folder, batch_seconds)
        self.totals = self.summed_table("totals", "token string", "n bigint")

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self.counts.write(self.count(df), trigger_id)
        self.totals.write(self.counts.read(since=trigger_id), trigger_id)

    def by_batch(self) -> DataFrame:
        """Return running totals as of each batch. A late message updates its own batch and all later ones."""
        return running_counts(self.counts.read())


class ClickstreamWordCount(ClickCounts):
    """Extends ``ClickCounts`` to store raw messages in ``messages`` and per-batch offset ranges in ``offsets``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_seconds: int = 10,
        *,
        preview: bool = False,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.preview = preview
        self.messages = self.table("messages", MESSAGES_SCHEMA)
        self.offsets = self.offsets_table()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, df: DataFrame, trigger_id: int) -> None:
        with cached(df) as messages:
            ranges = offset_ranges(messages, self.batch_seconds)
            counts = self.count(messages)
            self.write_all(
                trigger_id,
                (self.messages, messages),
                (self.offsets, ranges),
                (self.counts, counts),
            )
            if self.preview:
                ConsoleSink("Messages").write(messages.select("msg_value"), trigger_id)
                ConsoleSink(
                    "Offsets", order=[F.desc("batch_start"), *PARTITION_KEYS]
                ).write(ranges, trigger_id)
                ConsoleSink(
                    "Words", order=[F.desc("batch_start"), F.desc("n"), "token"]
                ).write(counts, trigger_id)


class ClickSessions(StreamJob):
    """Sessionizes each visitor's clicks. A late click can still merge two sessions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger_seconds: int = 10,
        gap_seconds: int = 30 * MINUTE,
    ):
        super().__init__(spark, folder, trigger_seconds)
        self.gap_seconds = gap_seconds
        self.bursts = self.table(
            "bursts", sessions.BURSTS_SCHEMA, sessions.merge_bursts
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("arrived_at", "msg_key")

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self.bursts.write(
            sessions.aggregate_click_bursts(df, self.gap_seconds), trigger_id
        )

    def sessions(self) -> DataFrame:
        """Return all sessions so far, including those that are still open."""
        return sessions.sessions(self.bursts.read(), self.gap_seconds)


class ClickReach(StreamJob):
    """Maintains compact hourly sketches of distinct visitors and words in ``sketches``."""

    def __init__(self, spark: SparkSession, folder: str, trigger_seconds: int = 10):
        super().__init__(spark, folder, trigger_seconds)
        self.sketches = self.table(
            "sketches", sketches.REACH_SKETCHES_SCHEMA, sketches.merge_reach
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self.sketches.write(sketches.build_reach_sketches(df), trigger_id)

    def estimates(self) -> DataFrame:
        return sketches.estimate_reach(self.sketches.read())


class HeavyTokens(StreamJob):
    """Tracks the most frequent words in a fixed-size summary that is replaced on each trigger.

    Every word with a relative frequency of at least ``2 / one_in`` is reported, and none below
    ``1 / one_in`` is. The estimation error is at most ``1 / one_in`` of all occurrences.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger_seconds: int = 10,
        one_in: int = 1000,
    ):
        super().__init__(spark, folder, trigger_seconds)
        self.one_in = one_in
        self.summary = self.table(
            "summary", f"trigger bigint, {sketches.FREQUENT_TOKENS_SCHEMA}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("msg_value")

    def process(self, df: DataFrame, trigger_id: int) -> None:
        counts = count_tokens(df, words(F.col("msg_value")))
        updated = sketches.update_frequent_tokens(
            self.latest_summary(trigger_id), counts, capacity=2 * self.one_in
        )
        self.summary.write(updated.withColumn("trigger", F.lit(trigger_id)), trigger_id)

    def latest_summary(self, before: int | None = None) -> DataFrame:
        last_load_id = self.summary.last_load(before) or 0
        return (
            self.summary.read(since=last_load_id, before=before)
            .filter(F.col("trigger") == last_load_id)
            .drop("trigger")
        )

    def heavy_tokens(self) -> DataFrame:
        return sketches.heavy_tokens(self.latest_summary(), self.one_in)
