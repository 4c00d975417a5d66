"""Streaming word count jobs for course names in a monitored directory of text files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import tokens
from tidemill.functions.times import batch_start
from tidemill.operators.tokens import count_tokens
from tidemill.sinks.base import Sink
from tidemill.sinks.console import ConsoleSink
from tidemill.storage import cached
from tidemill.streaming.job import StreamJob

PREVIEW_ROWS = 50


class FileWordCount(StreamJob):
    """Writes per-batch course name counts to ``counts`` and optionally prints the most frequent names."""

    count_keys = "batch_start timestamp, coursename string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_seconds: int = 10,
        *,
        preview: bool = False,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.batch_seconds = batch_seconds
        self.counts = self.summed_table("counts", self.count_keys, "n bigint")
        sort_cols = [F.desc("batch_start"), F.desc("n"), "coursename"]
        self.console = (
            ConsoleSink("Course names", PREVIEW_ROWS, sort_cols) if preview else None
        )

    def count(self, lines: DataFrame) -> DataFrame:
        return count_tokens(
            lines,
            tokens(F.col("line_text")),
            [batch_start(self.batch_seconds)],
            "coursename",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.console is None:
            self.counts.write(self.count(batch_df), batch_id)
            return
        with cached(self.count(batch_df)) as counts:
            self.counts.write(counts, batch_id)
            self.console.write(counts, batch_id)


class NewFileWordCount(FileWordCount):
    """Counts names only in files that arrived since the job first started, tagging counts with ``run_no``.

    Each start is recorded in ``runs``, so a restart reuses the first run's cutoff and picks up files
    that arrived while the job was down.
    """

    count_keys = f"run_no int, {FileWordCount.count_keys}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_seconds: int = 10,
        *,
        preview: bool = False,
        started_at: datetime | None = None,
    ):
        super().__init__(spark, folder, batch_seconds, preview=preview)
        self.runs = self.table("runs", "run_no int, started_at timestamp")
        self.started_at = started_at
        self.run_no = 0

    def outputs(self) -> list[Sink]:
        return [self.counts]

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Record the current run and filter out rows that arrived before the first run started."""
        self.run_no = (self.runs.last_load() or 0) + 1
        started_at = F.lit(self.started_at or datetime.now(UTC))
        run_cols = {"run_no": F.lit(self.run_no), "started_at": started_at}
        self.runs.write(self.spark.range(0, 1, 1, 1).withColumns(run_cols), self.run_no)
        (first_start_micros,) = (
            self.runs.read()
            .filter("run_no = 1")
            .select(F.unix_micros("started_at"))
            .first()
        )
        return stream.filter(F.unix_micros("arrived_at") >= first_start_micros)

    def count(self, lines: DataFrame) -> DataFrame:
        return super().count(lines).withColumn("run_no", F.lit(self.run_no))
