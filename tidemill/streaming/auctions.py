"""Streaming jobs for the auction bid feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.auctions import (
    batch_totals,
    format_count_lines,
    high_bids,
    item_counts,
    valid_bids,
)
from tidemill.operators.joins import LookupTable
from tidemill.operators.merging import latest_by_key, sum_by_key
from tidemill.sinks.console import ConsoleSink
from tidemill.sinks.text_batches import TextBatchSink
from tidemill.storage import cached
from tidemill.streaming.job import StreamJob
from tidemill.streaming.spans import TimeSpan


class AuctionActivity(StreamJob):
    """Counts each batch's bids per item (``counts``) and overall (``totals``), and exports item counts as text."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_seconds: int = 10,
        *,
        text_folder: str | None = None,
        preview: bool = False,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.batch_seconds = batch_seconds
        self.preview = preview
        self.counts = self.summed_table(
            "counts", "batch_start timestamp, item string", "n bigint"
        )
        self.totals = self.summed_table(
            "totals", "batch_start timestamp", "totalitems bigint"
        )
        self.text = TextBatchSink(spark, text_folder or f"{folder}/text")

    def process(self, df: DataFrame, trigger_id: int) -> None:
        with cached(item_counts(valid_bids(df), self.batch_seconds)) as counts:
            span = TimeSpan.of(counts, "batch_start")
            if span is None:
                return
            totals = batch_totals(counts)
            # A batch can span triggers, so the text export must include counts from earlier triggers.
            previous = self.counts.read(before=trigger_id).filter(
                span.holds("batch_start")
            )
            merged = sum_by_key(
                counts.union(previous.join(totals, "batch_start", "left_semi")),
                ["batch_start", "item"],
            )
            self.write_all(
                trigger_id,
                (self.counts, counts),
                (self.totals, totals),
                (self.text, format_count_lines(merged)),
            )
            if self.preview:
                ConsoleSink(
                    "Bids per item", order=[F.desc("batch_start"), F.desc("n"), "item"]
                ).write(counts, trigger_id)
                ConsoleSink("Bids in all", order=[F.desc("batch_start")]).write(
                    totals, trigger_id
                )

    def report(self) -> DataFrame:
        """Return each batch's item counts joined with the batch total."""
        return LookupTable(self.totals.read(), "batch_start").join(self.counts.read())


class HighBids(StreamJob):
    """Tracks each auction's highest bid in Spark's state store and upserts changes into ``leaders``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, trigger_seconds: int = 10):
        super().__init__(spark, folder, trigger_seconds)
        schema = "auction_id string, item string, bidder string, high_bid double, bid_at timestamp, bids bigint"
        # An auction's bid count increases monotonically, so it identifies the latest update.
        self.leaders = self.table(
            "leaders",
            schema,
            partial(latest_by_key, keys=["auction_id"], order=["bids"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return high_bids(valid_bids(stream))

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self.leaders.write(df, trigger_id)
