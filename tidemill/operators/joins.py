"""Equi-joins that handle key skew on either side."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    TimestampType,
)

from tidemill.session import broadcast_bytes, rows_per_task
from tidemill.storage import Materializer, cut_lineage

_ROW_ID = "_row_id"
_SALT_CELL = "_cell"
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Only keys with more than this fraction of the joined rows are salted, which bounds the broadcast list of hot keys.
_SPLIT_SHARE = 1 / 50_000


class LookupTable:
    """A materialized DataFrame whose size is measured once, for reuse across joins.

    The data is written to shared storage: unlike a cache, it does not change if an executor is lost after
    the source has been updated. Pass ``facts_per_key``, the maximum number of fact rows per join key, to let
    joins skip hot key detection where possible.
    """

    def __init__(
        self,
        rows: DataFrame,
        *keys: str,
        store: Materializer = cut_lineage,
        facts_per_key: int | None = None,
    ):
        self.keys = list(keys)
        self._facts_per_key = facts_per_key
        self._numbered = store(_with_row_id(rows))
        self.count, self.bytes = _measure_size(self.rows)

    @property
    def rows(self) -> DataFrame:
        return self._numbered.drop(_ROW_ID)

    @property
    def is_small(self) -> bool:
        return self.bytes <= broadcast_bytes(self._numbered.sparkSession)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Compute ``facts.join(self.rows, self.keys, how)``, broadcasting a small table or else salting hot keys."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"the join type must be one of {_JOIN_TYPES}, not {how!r}")
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        if self._has_no_hot_key():
            return facts.join(self.rows.coalesce(1), self.keys, how)
        facts = cut_lineage(_with_row_id(facts))
        lookup_df = self._numbered
        if how in ("left_semi", "left_anti"):
            lookup_df = lookup_df.groupBy(*self.keys).agg(F.min(_ROW_ID).alias(_ROW_ID))
        return _salted_join(facts, lookup_df, self.keys, how)

    def part(self, condition: str, *columns: str) -> LookupTable:
        """Filter by ``condition`` and select the join keys and ``columns``, without materializing again."""
        subset = copy(self)
        subset._numbered = self._numbered.filter(condition).select(
            *self.keys, *columns, _ROW_ID
        )
        if not (self.is_small or self._has_no_hot_key()):
            subset.count, subset.bytes = _measure_size(subset.rows)
        return subset

    def _has_no_hot_key(self) -> bool:
        max_rows = rows_per_task(self._numbered.sparkSession)
        return (
            self._facts_per_key is not None
            and self._facts_per_key * max(self.count, 1) <= max_rows
        )


def fits_broadcast(rows: DataFrame) -> bool:
    return _measure_size(rows)[1] <= broadcast_bytes(rows.sparkSession)


def _measure_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and in-memory size in bytes, using a full scan rather than the optimizer's estimate."""
    row_bytes = F.lit(8 * (len(rows.columns) + 1))
    for field in rows.schema:
        data_type = field.dataType
        if isinstance(data_type, ArrayType):
            row_bytes += 8 * F.zeroifnull(F.array_size(field.name).cast("bigint"))
            data_type = data_type.elementType
        if not isinstance(data_type, _FIXED_WIDTH):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    row_count, total_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count, total_bytes or 0


def _with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique row ID. The IDs are materialized before use so that salting is deterministic across task retries."""
    return rows.withColumn(_ROW_ID, F.monotonically_increasing_id())


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with a salt grid per hot key: replicate each left row across a grid row, each right row down a column."""
    grids = _hot_key_grids(left, right, keys, how)
    if grids.isEmpty():
        return left.drop(_ROW_ID).join(right.drop(_ROW_ID), keys, how)

    height = F.coalesce("_height", F.lit(1))
    width = F.coalesce("_width", F.lit(1))
    row_start = F.pmod(F.xxhash64(_ROW_ID), height) * width
    col_index = F.pmod(F.xxhash64(_ROW_ID), width)

    def add_salt(df: DataFrame, cells: Column) -> DataFrame:
        with_grid = df.join(F.broadcast(grids), keys, "left")
        return with_grid.withColumn(_SALT_CELL, F.explode(cells)).drop(
            _ROW_ID, "_height", "_width"
        )

    left = add_salt(left, F.sequence(row_start, row_start + width - 1))
    right = add_salt(right, F.sequence(col_index, height * width - 1, width))
    return left.join(right, [*keys, _SALT_CELL], how).drop(_SALT_CELL)


def _hot_key_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Return the salt grid dimensions for each key whose join output exceeds the per-task row limit."""

    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").cast("double").alias(count_col))

    key_counts = count_by_key(left.dropna(subset=keys), "_left").join(
        count_by_key(right, "_right"), keys, "left"
    )
    left_count = F.col("_left")
    right_count = F.coalesce("_right", F.lit(1.0))
    num_cells = F.ceil(left_count * right_count / rows_per_task(left.sparkSession))
    # Only an inner join may replicate left rows. Square cells minimize replication.
    balanced_height = F.least(
        num_cells, F.ceil(F.sqrt(num_cells * left_count / right_count))
    )
    height = balanced_height if how == "inner" else num_cells
    oversized_keys = cut_lineage(key_counts.filter(num_cells > 1))
    hot_keys = oversized_keys.filter(
        num_cells > _SPLIT_SHARE * oversized_keys.agg(F.sum(num_cells)).scalar()
    )
    return hot_keys.select(
        *keys, height.alias("_height"), F.ceil(num_cells / height).alias("_width")
    )
