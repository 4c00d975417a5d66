"""Base class and lifecycle management for streaming jobs."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemill.operators.logs import OFFSET_RANGES_SCHEMA, merge_offset_ranges
from tidemill.operators.merging import sum_by_key
from tidemill.session import run_concurrently
from tidemill.sinks.base import Sink
from tidemill.sinks.folder_table import FolderTable, MergeFunction
from tidemill.storage import Location

STOP_GRACE_SECONDS = 30

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class that calls ``process`` for each non-empty trigger of a stream.

    The checkpoint and default outputs are stored in ``folder``. Spark commits a trigger only after
    ``process`` returns, and replays it with the same ID after a crash. ``process`` uses that ID as the
    load ID for every write, so each output receives each trigger exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, trigger_seconds: int):
        self.spark = spark
        self.folder = folder
        self.trigger_seconds = trigger_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that are declared once on the streaming DataFrame."""
        return stream

    @abstractmethod
    def process(self, df: DataFrame, trigger_id: int) -> None:
        """Write the outputs for one trigger of the prepared stream."""

    def outputs(self) -> list[Sink]:
        return [value for value in vars(self).values() if isinstance(value, Sink)]

    def start(
        self, stream: DataFrame, *, drain: bool = False, paced: bool = True
    ) -> StreamingQuery:
        """Start the query in the background, resuming from the checkpoint if one exists.

        If ``paced`` is false, triggers fire as soon as input is available instead of at the trigger interval.
        """
        checkpoint = f"{self.folder}/checkpoint"
        if not Location(self.spark, checkpoint).exists() and any(
            sink.has_loads() for sink in self.outputs()
        ):
            raise ValueError(
                f"there is no progress in {checkpoint}, but an output already holds loads; "
                "starting from trigger 0 would replace them"
            )
        interval = f"{self.trigger_seconds if paced else 0} seconds"
        trigger_options = (
            {"availableNow": True} if drain else {"processingTime": interval}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_trigger)
        )
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )

    def run(
        self, stream: DataFrame, *, drain: bool = False, time_limit: float | None = None
    ) -> StreamingQuery:
        """Run until stopped or until ``time_limit`` seconds have elapsed, re-raising any query failure.

        With ``drain``, the job also stops once it has processed all input that was available at startup.
        """
        query = self.start(stream, drain=drain)
        try:
            query.awaitTermination(time_limit)
            _await_active_trigger(query)
            if error := query.exception():
                raise error
        finally:
            query.stop()
        return query

    def drain(self, stream: DataFrame) -> StreamingQuery:
        """Process all currently available input, then stop."""
        return self.run(stream, drain=True)

    def write_all(self, trigger_id: int, *writes: tuple[Sink, DataFrame]) -> None:
        """Write to several sinks concurrently, with no ordering guarantee."""
        run_concurrently(
            self.spark, *(partial(sink.write, df, trigger_id) for sink, df in writes)
        )

    def table(
        self, name: str, schema: str, merge_fn: MergeFunction | None = None
    ) -> FolderTable:
        """Return a table in the job's directory."""
        return FolderTable(self.spark, f"{self.folder}/{name}", schema, merge_fn)

    def summed_table(self, name: str, keys: str, sum_columns: str) -> FolderTable:
        """Return a table in the job's directory that sums ``sum_columns`` by ``keys`` across triggers."""
        return self.table(
            name,
            f"{keys}, {sum_columns}",
            partial(sum_by_key, keys=StructType.fromDDL(keys).names),
        )

    def offsets_table(self) -> FolderTable:
        return self.table("offsets", OFFSET_RANGES_SCHEMA, merge_offset_ranges)

    def _on_trigger(self, df: DataFrame, trigger_id: int) -> None:
        # The stream has its own session, so set this here. This encoding lets timestamp filters skip whole files.
        df.sparkSession.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        # Calling isEmpty() on a stateful stream would run part of its state update twice.
        if self.output_mode == "append" and df.isEmpty():
            _log.info("%s: trigger %d was empty", type(self).__name__, trigger_id)
            return
        start_time = time.monotonic()
        self.process(df, trigger_id)
        _log.info(
            "%s: trigger %d took %.2f s",
            type(self).__name__,
            trigger_id,
            time.monotonic() - start_time,
        )


def _await_active_trigger(query: StreamingQuery) -> None:
    """Wait up to the grace period for the active trigger. An interrupted trigger is replayed on restart."""
    deadline = time.monotonic() + STOP_GRACE_SECONDS
    initial_timestamp = _last_trigger_timestamp(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _last_trigger_timestamp(query) == initial_timestamp
    ):
        if time.monotonic() > deadline:
            return
        time.sleep(0.05)


def _last_trigger_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress if query.isActive else None
    return progress and progress["timestamp"]
