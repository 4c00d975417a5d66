"""Parsing and aggregation of the bid feed: ``~``-delimited lines with no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import format_count_line, plain_decimal, split_delimited
from tidemill.functions.times import batch_start
from tidemill.operators.merging import earliest_by_key
from tidemill.operators.records import with_named_fields

# Bid line format: the delimiter, the minimum field count of a valid line, and the fields to extract.
DELIMITER = "~"
MIN_FIELDS = 8
FIELD_POSITIONS = {"auction_id": 0, "bid": 1, "bidder": 3, "item": 7}


def parse_bid_lines(lines: DataFrame) -> DataFrame:
    """Parse every line, adding ``field_count`` and ``is_valid``. Named fields are null for invalid lines."""
    records = with_named_fields(
        lines, split_delimited(F.col("line_text"), DELIMITER), FIELD_POSITIONS
    )
    is_valid = F.coalesce(F.col("field_count") >= MIN_FIELDS, F.lit(False))
    return records.withColumns(
        {
            "is_valid": is_valid,
            **{name: F.when(is_valid, F.col(name)) for name in FIELD_POSITIONS},
        }
    )


def valid_bids(lines: DataFrame) -> DataFrame:
    return (
        parse_bid_lines(lines).filter("is_valid").select("arrived_at", *FIELD_POSITIONS)
    )


def item_counts(bids: DataFrame, batch_seconds: int) -> DataFrame:
    """Count bids per batch and item, as ``n``."""
    return bids.groupBy(batch_start(batch_seconds), "item").agg(F.count("*").alias("n"))


def batch_totals(counts: DataFrame) -> DataFrame:
    """Sum the bid counts per batch, as ``totalitems``. This counts lines, not distinct auctions."""
    return counts.groupBy("batch_start").agg(F.sum("n").alias("totalitems"))


def format_count_lines(counts: DataFrame) -> DataFrame:
    """Format item counts as ``(item,n)`` lines for text files."""
    return counts.select(
        "batch_start", format_count_line(F.col("item"), F.col("n")).alias("out_line")
    )


def leading_items(counts: DataFrame) -> DataFrame:
    """Return the item with the most bids in each batch, including ties, with its ``share`` of the batch's bids."""
    batch_stats = counts.groupBy("batch_start").agg(
        F.max("n").alias("n"), F.sum("n").alias("total")
    )
    top_items = counts.join(batch_stats, ["batch_start", "n"])
    return top_items.select(
        "batch_start", "item", "n", (F.col("n") / F.col("total")).alias("share")
    )


def item_summary(bids: DataFrame, batch_seconds: int) -> DataFrame:
    """Return each item's bid count, distinct auction count and peak batch (the earliest, if several tie)."""
    batched = bids.select("item", batch_start(batch_seconds), "auction_id")
    # Count by batch and by auction in one pass; batch_start is non-null only in the first grouping set.
    grouping_sets = [["item", "batch_start"], ["item", "auction_id"]]
    counts = batched.groupingSets(grouping_sets, *batched.columns).agg(
        F.count("*").alias("n")
    )
    bids_per_batch = F.when(F.col("batch_start").isNotNull(), F.col("n"))
    peak_sort_key = F.when(
        bids_per_batch.isNotNull(), F.struct(-F.col("n"), "batch_start")
    )
    return counts.groupBy("item").agg(
        F.sum(bids_per_batch).alias("bids"),
        F.count_if(F.col("auction_id") != "").alias("auctions"),
        F.max(bids_per_batch).alias("peak_bids"),
        F.min_by("batch_start", peak_sort_key).alias("peak_batch"),
    )


def high_bids(bids: DataFrame) -> DataFrame:
    """Return each auction's highest bid and bid count. Ties go to the earliest bid.

    Lines without an auction id or a plain decimal amount are ignored. This also runs as a streaming aggregate.
    """
    eligible_bids = bids.select(
        "auction_id",
        "item",
        "bidder",
        plain_decimal(F.col("bid"), signed=False).alias("high_bid"),
        F.col("arrived_at").alias("bid_at"),
        F.lit(1).alias("bids"),
    ).filter((F.col("auction_id") != "") & F.col("high_bid").isNotNull())
    sort_keys = [-F.col("high_bid"), "bid_at", "bidder", "item"]
    return earliest_by_key(eligible_bids, ["auction_id"], sort_keys, summed=["bids"])
