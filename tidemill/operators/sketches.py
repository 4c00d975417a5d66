"""Bounded-size sketches for approximate distinct counts, frequent tokens and quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import words
from tidemill.functions.times import hour_start

REACH_SKETCHES_SCHEMA = (
    "hour_start timestamp, messages bigint, visitors binary, tokens binary"
)
FREQUENT_TOKENS_SCHEMA = "token string, n bigint"


def build_reach_sketches(messages: DataFrame, precision: int = 14) -> DataFrame:
    """Compute hourly message counts and HyperLogLog sketches of message keys and words.

    A sketch has ``2 ** precision`` registers: 8 KiB and a standard error of 0.8% by default.
    """
    occurrences = messages.select(
        hour_start(), "msg_key", F.posexplode_outer(words(F.col("msg_value")))
    )
    is_first = F.coalesce("pos", F.lit(0)) == 0
    # Hash the key first, because the sketch ignores empty strings.
    visitor_hash = F.when(
        is_first & F.col("msg_key").isNotNull(), F.xxhash64("msg_key")
    )
    return occurrences.groupBy("hour_start").agg(
        F.count_if(is_first).alias("messages"),
        F.hll_sketch_agg(visitor_hash, precision).alias("visitors"),
        F.hll_sketch_agg("col", precision).alias("tokens"),
    )


def merge_reach(
    sketches: DataFrame, keys: Sequence[str] = ("hour_start",)
) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.hll_union_agg("visitors").alias("visitors"),
        F.hll_union_agg("tokens").alias("tokens"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors and tokens per hour, plus a grand total row with a null ``hour_start``."""
    with_total = sketches.unionByName(
        merge_reach(sketches, keys=()), allowMissingColumns=True
    )
    return with_total.withColumns(
        {name: F.hll_sketch_estimate(name) for name in ("visitors", "tokens")}
    )


def update_frequent_tokens(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact token counts into a Misra-Gries summary of at most ``capacity`` tokens.

    The row with a null token holds the exact total N. A token's ``n`` never exceeds its true count and is
    at most N / (capacity + 1) below it, regardless of how the counts were batched (Agarwal et al., "Mergeable
    Summaries", 2012).
    """
    token_and_total = F.explode(F.array("token", F.lit(None))).alias("token")
    merged = (
        summary.unionByName(counts.select(token_and_total, "n"))
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    # Keep the total row, the top ``capacity`` tokens, and the first evicted token, which sets the decrement.
    top_counts = merged.orderBy(F.desc("n"), F.asc_nulls_first("token")).limit(
        capacity + 2
    )
    decrement = (
        F.when(F.count("*") > capacity + 1, F.min("n")).otherwise(0).alias("toll")
    )
    with_decrement = top_counts.agg(
        decrement, F.collect_list(F.struct("token", "n")).alias("kept")
    )
    adjusted_count = F.col("n") - F.when(F.col("token").isNull(), 0).otherwise(
        F.col("toll")
    )
    return (
        with_decrement.select("toll", F.inline("kept"))
        .select("token", adjusted_count.alias("n"))
        .filter("n > 0")
    )


def heavy_tokens(summary: DataFrame, inverse_support: int) -> DataFrame:
    """Return the heavy hitters: tokens guaranteed to account for at least ``1 / inverse_support`` of occurrences."""
    total = summary.filter(F.col("token").isNull()).agg(F.max("n")).scalar()
    tokens = summary.filter(F.col("token").isNotNull())
    estimates = tokens.select(
        "token", F.col("n").alias("estimate"), total.alias("total")
    )
    return estimates.filter(F.col("estimate") * inverse_support >= F.col("total"))


def quantiles_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    accuracy: int = 2000,
) -> DataFrame:
    """Count each key's non-null values as ``n`` and estimate quantiles with rank error at most ``n / accuracy``."""
    estimates = F.percentile_approx(
        value_column, list(quantiles.values()), accuracy
    ).alias("estimates")
    summary = (
        df.dropna(subset=value_column)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), estimates)
    )
    return summary.select(
        *keys,
        "n",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )
