"""Aggregations that can be reapplied to their own output to update a table incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns for each key. A sum is null if all of its inputs are null."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def net_count(rows: DataFrame, count: str = "held") -> DataFrame:
    """Sum ``count`` over otherwise identical rows and drop zero totals, so a count of -1 retracts a row."""
    return sum_by_key(rows, [name for name in rows.columns if name != count]).filter(
        F.col(count) != 0
    )


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the last row for each key by ``order``, with nulls sorting first.

    The columns in ``summed`` are instead summed over all rows of the key. This is cheapest when ``order`` names all
    remaining columns: the sort key then holds the whole row, so no separate payload is shuffled.
    """
    return _deduplicate_by_key(rows, keys, order, summed, F.max, F.max_by)


def earliest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Like ``latest_by_key``, but return the first row for each key."""
    return _deduplicate_by_key(rows, keys, order, summed, F.min, F.min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    summed: Sequence[str],
    agg_fn: Callable[[Column], Column],
    agg_by_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Use an aggregate instead of a window so each task reduces a hot key to one row before the shuffle.
    value_cols = [name for name in rows.columns if name not in (*keys, *summed)]
    order_covers_values = set(value_cols) <= {
        name for name in order if isinstance(name, str)
    }
    selected = (
        agg_fn(F.struct(*order))
        if order_covers_values
        else agg_by_fn(F.struct(*value_cols), F.struct(*order))
    )
    aggregated = rows.groupBy(*keys).agg(
        selected.alias("_chosen"), *(F.sum(name).alias(name) for name in summed)
    )
    return aggregated.select(
        *(f"_chosen.{name}" if name in value_cols else name for name in rows.columns)
    )


def top_n_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows for each key, with their 1-based row number in ``place``.

    For counts up to 1,000, Spark also applies the limit before the shuffle, so large groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)
