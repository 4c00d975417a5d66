"""Per-batch token counts and the views derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.times import DAY, add_seconds, floor_time
from tidemill.operators.merging import sum_by_key, top_n_by_key
from tidemill.operators.scans import OrderedRows


def count_tokens(
    df: DataFrame,
    tokens: Column,
    group_by: Sequence[Column | str] = (),
    name: str = "token",
) -> DataFrame:
    """Count the occurrences of each element of the ``tokens`` array per group, as ``n``."""
    occurrences = df.select(*group_by, F.explode(tokens).alias(name))
    return occurrences.groupBy(*occurrences.columns).agg(F.count("*").alias("n"))


def top_tokens(counts: DataFrame, top_n: int, name: str = "token") -> DataFrame:
    """Return the most frequent tokens per batch. Ties are broken by code point for deterministic results."""
    ranked = top_n_by_key(counts, ["batch_start"], [F.desc("n"), name], top_n)
    return ranked.select("batch_start", "place", name, "n")


def running_counts(counts: DataFrame) -> DataFrame:
    """Add ``running_n``, each token's cumulative count through the current batch.

    Rows are chunked by day, so even a hot token's window partition holds just one row per batch in that day.
    """
    ordered_counts = OrderedRows.in_blocks(
        counts, ["token"], ["batch_start"], floor_time("batch_start", DAY)
    )
    return ordered_counts.scan(running={"running_n": F.col("n")}).rows


def sliding_counts(
    counts: DataFrame, window_seconds: int, batch_seconds: int
) -> DataFrame:
    """Sum counts over windows that slide by one batch, replicating per-batch counts rather than raw tokens."""
    if window_seconds < batch_seconds or window_seconds % batch_seconds:
        raise ValueError("a window must last a whole number of batches")
    offsets = F.explode(
        F.sequence(
            F.lit(batch_seconds - window_seconds), F.lit(0), F.lit(batch_seconds)
        )
    )
    exploded = counts.withColumn("shift", offsets)
    windows = exploded.select(
        add_seconds("batch_start", F.col("shift")).alias("window_start"), "token", "n"
    )
    return sum_by_key(windows, ["window_start", "token"])


def trending_tokens(counts: DataFrame, batch_seconds: int, top_n: int) -> DataFrame:
    """Return each batch's tokens with the largest count increase over the immediately preceding batch."""
    window = Window.partitionBy("token").orderBy("batch_start")
    is_adjacent = F.lag("batch_start").over(window) == add_seconds(
        "batch_start", -batch_seconds
    )
    with_previous = counts.withColumn(
        "previous_n", F.when(is_adjacent, F.lag("n").over(window)).otherwise(0)
    )
    increase = F.col("n") - F.col("previous_n")
    ranked = top_n_by_key(
        with_previous.filter(increase > 0),
        ["batch_start"],
        [increase.desc(), "token"],
        top_n,
    )
    return ranked.select(
        F.col("batch_start").alias("window_start"), "place", "token", "n", "previous_n"
    )
