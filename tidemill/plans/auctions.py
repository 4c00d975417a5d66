"""Plans for the auction bid feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import auctions
from tidemill.operators.recommendations import fit_preference_model
from tidemill.plans.schedule import BATCH_SECONDS
from tidemill.sinks.folder_table import FolderTable
from tidemill.sinks.text_batches import TextBatchSink
from tidemill.sources.live import rebase_lines_to_now, socket_lines
from tidemill.sources.tables import LINES_SCHEMA, read_table, stream_table
from tidemill.storage import cached, new_work_folder
from tidemill.streaming.auctions import AuctionActivity, HighBids

_BATCH_SECONDS = BATCH_SECONDS["auction_lines"]


def _read_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return auctions.valid_bids(read_table(spark, data_dir, "auction_lines"))


def auction_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bids, compute per-item and total counts for each batch, and save the counts as text."""
    job = AuctionActivity(spark, new_work_folder(spark, "auction-activity"))
    job.drain(stream_table(spark, data_dir, "auction_lines"))
    return job.report()


def auction_live_socket(
    spark: SparkSession,
    data_dir: str,
    address: tuple[str, int] | None = None,
    time_limit: float | None = None,
) -> DataFrame:
    """Count bids from the socket at ``address`` in processing-time batches until stopped.

    Without an address, replay the stored lines through the same job instead of opening a socket. Each
    timestamp is rebased to the run's start plus its time offset in the feed, and the job stops at end of input.
    """
    job = AuctionActivity(spark, new_work_folder(spark, "live-bids"))
    if address:
        job.run(socket_lines(spark, *address), time_limit=time_limit)
    else:
        stored_lines = read_table(spark, data_dir, "auction_lines")
        job.drain(
            rebase_lines_to_now(
                stream_table(spark, data_dir, "auction_lines"),
                stored_lines,
                job.batch_seconds,
            )
        )
    return job.report()


def auction_high_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bids and track the highest bid for each auction."""
    job = HighBids(spark, new_work_folder(spark, "high-bids"))
    job.drain(stream_table(spark, data_dir, "auction_lines"))
    return job.leaders.read()


def auction_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid bid lines and quarantine those with too few fields in a single pass, then return both."""
    schema = f"{LINES_SCHEMA}, field_count int, is_valid boolean, auction_id string, item string"
    destination = F.when(F.col("is_valid"), "records").otherwise("quarantine")
    table = FolderTable(
        spark, new_work_folder(spark, "bid-lines"), schema, sides=destination
    )
    table.write(auctions.parse_bid_lines(read_table(spark, data_dir, "auction_lines")))
    return table.read()


def auction_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch's item counts as text, rewrite the latest batch, and read the files back."""
    sink = TextBatchSink(spark, new_work_folder(spark, "item-counts"))
    with cached(
        auctions.format_count_lines(
            auctions.item_counts(_read_bids(spark, data_dir), _BATCH_SECONDS)
        )
    ) as lines:
        sink.write(lines)
        sink.write(
            lines.filter(
                F.col("batch_start") == lines.agg(F.max("batch_start")).scalar()
            )
        )
    return sink.read()


def auction_leading_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item with the most bids in each batch, including ties."""
    return auctions.leading_items(
        auctions.item_counts(_read_bids(spark, data_dir), _BATCH_SECONDS)
    )


def auction_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid count, distinct auction count and peak batch for each item."""
    return auctions.item_summary(_read_bids(spark, data_dir), _BATCH_SECONDS)


def auction_item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items that each bidder has not bid on, with their predicted probabilities."""
    return fit_preference_model(_read_bids(spark, data_dir)).recommend(5)
