"""Replay a stored feed in time segments to simulate stops, restarts and crashes."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.sources.tables import stream_parquet
from tidemill.sources.text_files import (
    read_text_folder,
    format_timestamped_line,
    stream_text_folder,
)
from tidemill.storage import Location, scratch_folder


class Replay:
    """A context manager that delivers a stored feed to a watched folder, one segment at a time.

    ``cuts`` are the timestamps at which a new segment begins. The feed is copied to a staging folder for the
    lifetime of the context, so a job that needs no pauses in its input should stream the stored table directly.
    """

    def __init__(
        self, rows: DataFrame, cuts: Sequence[datetime], time_column: str = "arrived_at"
    ):
        self._spark = rows.sparkSession
        self._rows = rows
        boundary_flags = (
            F.when(F.col(time_column) >= F.lit(boundary), 1).otherwise(0)
            for boundary in cuts
        )
        self._stretch = sum(boundary_flags, F.lit(0)).alias("stretch")
        self._pending = list(range(len(cuts) + 1))

    @classmethod
    def in_halves(cls, rows: DataFrame) -> Replay:
        return cls(rows, [arrival_midpoint(rows)])

    def __enter__(self) -> Replay:
        with ExitStack() as stack:
            folder = stack.enter_context(scratch_folder(self._spark))
            self._stage(f"{folder}/staged")
            self._folder = Location(self._spark, folder)
            self._folder.make_folder("inbox")
            self.inbox = f"{folder}/inbox"
            self._cleanup = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def _stage(self, path: str) -> None:
        self._rows.select("*", self._stretch).write.partitionBy("stretch").parquet(path)

    def stream(self) -> DataFrame:
        """Return a stream of all past and future deliveries."""
        return stream_parquet(
            self._spark, self.inbox, self._rows.schema, recursiveFileLookup=True
        )

    def delivered(self) -> DataFrame:
        """Return the delivered rows as a batch DataFrame that picks up later deliveries when refreshed."""
        return (
            self._spark.read.schema(self._rows.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.inbox)
        )

    def deliver(self) -> bool:
        """Atomically move the next segment into the inbox. Return False if none remain."""
        if not self._pending:
            return False
        segment = self._pending.pop(0)
        if self._folder.holds(f"staged/stretch={segment}"):
            self._folder.move(f"staged/stretch={segment}", f"inbox/{segment}")
        return True


class TextReplay(Replay):
    """Delivers stored lines as timestamped text files."""

    def _stage(self, path: str) -> None:
        self._rows.select(format_timestamped_line(), self._stretch).write.partitionBy(
            "stretch"
        ).text(path)

    def stream(self) -> DataFrame:
        return stream_text_folder(self._spark, self.inbox, stamped=True)

    def delivered(self) -> DataFrame:
        return read_text_folder(self._spark, self.inbox, stamped=True)


def arrival_midpoint(rows: DataFrame) -> datetime:
    """Return the midpoint of the earliest and latest arrival times, rounded down to a whole second."""
    arrival_seconds = F.unix_seconds("arrived_at")
    earliest, latest = rows.agg(F.min(arrival_seconds), F.max(arrival_seconds)).first()
    return datetime.fromtimestamp(
        0 if earliest is None else (earliest + latest) // 2, UTC
    )
