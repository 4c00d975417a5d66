"""Skew-resistant running aggregates and lag/lead values per key.

A standard window sends all rows for a key to one task. This module splits each key's ordered rows into
chunks and applies a window to each chunk. A second window, over one summary row per chunk, computes
the values to carry over from the other chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.session import target_parallelism
from tidemill.storage import cached, cut_lineage

_CHUNK = "_piece"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within ``keys``. Keys must be non-null, and the ordering must have no ties."""

    _pieces: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    _cut_keys: DataFrame | None = None

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], block_id: Column
    ) -> OrderedRows:
        """Chunk rows by ``block_id``, which must be non-decreasing in ``order`` and bound the chunk size."""
        return cls(df.withColumn(_CHUNK, block_id), keys, order)

    @classmethod
    def in_ranges(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        ranges: int | None = None,
    ) -> OrderedRows:
        """Range-partition rows into roughly equal chunks regardless of skew; by default one per task."""
        ranges = ranges or target_parallelism(df.sparkSession)
        with cached(df):
            # Range boundaries are sampled, so materialize the partitions before anything depends on them.
            partitioned = df.repartitionByRange(ranges, *keys, *order)
            chunks = cut_lineage(partitioned.withColumn(_CHUNK, F.spark_partition_id()))
        # Only the last key of a range can continue into the next, so there is at most one such key per range.
        boundary_keys = (
            chunks.groupBy(_CHUNK)
            .agg(F.max(F.struct(*keys)).alias("key"))
            .select("key.*")
        )
        # Partition by chunk ID, since hash partitioning would send several ranges of a hot key to one task.
        return cls(chunks.repartitionById(ranges, _CHUNK), keys, order, boundary_keys)

    @property
    def rows(self) -> DataFrame:
        return self._pieces.drop(_CHUNK)

    def scan(
        self,
        *,
        running: Mapping[str, Column] | None = None,
        greatest: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> OrderedRows:
        """Add named window columns computed over each key's ordered rows.

        ``running`` is the cumulative sum of a non-null value through the current row; ``greatest`` is the running max.
        ``previous`` and ``following`` return the nearest non-null value before and after the row, if any.
        """
        chunk_keys = [*self.keys, _CHUNK]
        sort_key = F.struct(*self.order)
        local_exprs = {}
        summary_exprs = {}
        carry_exprs = {}
        final_exprs = {}

        for name, value in (running or {}).items():
            chunk_window, carry_window = self._windows(F.asc)
            local_exprs[name] = F.sum(value).over(
                chunk_window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
            )
            summary_exprs[name] = F.sum(value)
            carry_exprs[name] = F.sum(name).over(carry_window)
            final_exprs[name] = F.col(name) + F.coalesce(f"_from_{name}", F.lit(0))

        for name, value in (greatest or {}).items():
            chunk_window, carry_window = self._windows(F.asc)
            local_exprs[name] = F.max(value).over(
                chunk_window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
            )
            summary_exprs[name] = F.max(value)
            carry_exprs[name] = F.max(name).over(carry_window)
            final_exprs[name] = F.greatest(name, f"_from_{name}")

        for values, direction, nearest_by in (
            (previous, F.asc, F.max_by),
            (following, F.desc, F.min_by),
        ):
            for name, value in (values or {}).items():
                chunk_window, carry_window = self._windows(direction)
                local_exprs[name] = F.last(value, ignorenulls=True).over(
                    chunk_window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
                )
                summary_exprs[name] = nearest_by(
                    value, F.when(value.isNotNull(), sort_key)
                )
                carry_exprs[name] = F.last(name, ignorenulls=True).over(carry_window)
                final_exprs[name] = F.coalesce(name, f"_from_{name}")

        spanning_rows = self._pieces
        if self._cut_keys is not None:
            spanning_rows = spanning_rows.join(
                F.broadcast(self._cut_keys), list(self.keys), "left_semi"
            )
        summaries = spanning_rows.groupBy(*chunk_keys).agg(
            *(expr.alias(name) for name, expr in summary_exprs.items())
        )
        carryover = summaries.select(
            *chunk_keys,
            *(expr.alias(f"_from_{name}") for name, expr in carry_exprs.items()),
        )
        if self._cut_keys is not None:
            # Safe to broadcast: at most two rows per range, for its first and last keys.
            carryover = F.broadcast(carryover)

        scanned = (
            self._pieces.withColumns(local_exprs)
            .join(carryover, chunk_keys, "left")
            .withColumns(final_exprs)
        )
        return replace(
            self, _pieces=scanned.select(*self._pieces.columns, *final_exprs)
        )

    def _windows(
        self, direction: Callable[[str], Column]
    ) -> tuple[WindowSpec, WindowSpec]:
        chunk_window = Window.partitionBy(*self.keys, _CHUNK).orderBy(
            *map(direction, self.order)
        )
        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(_CHUNK))
            .rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )
        return chunk_window, carry_window
