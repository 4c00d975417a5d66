"""The time range covered by a trigger, used to prune reads of stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TimeSpan:
    """An inclusive time range, in microseconds since the epoch."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> TimeSpan | None:
        min_micros, max_micros = df.agg(
            F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
        ).first()
        return None if min_micros is None else cls(min_micros, max_micros)

    def widened(self, *, seconds_before: int = 0, seconds_after: int = 0) -> TimeSpan:
        return TimeSpan(
            self.first - seconds_before * 1_000_000,
            self.last + seconds_after * 1_000_000,
        )

    def holds(self, column: str) -> Column:
        """Return a range predicate with literal bounds, which Spark pushes down to the Parquet reader."""
        return F.col(column).between(
            F.timestamp_micros(F.lit(self.first)), F.timestamp_micros(F.lit(self.last))
        )
