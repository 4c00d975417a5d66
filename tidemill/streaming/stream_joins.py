"""Stream-stream join jobs that produce exact results regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import MINUTE
from tidemill.operators.customers import (
    ATTRIBUTION_SCHEMA,
    TOUCHPOINTS_SCHEMA,
    attribute_to_last_click,
    merge_credits,
    build_touchpoints,
)
from tidemill.operators.joins import LookupTable
from tidemill.operators.keyed import KeyedTable, LookupKeys
from tidemill.operators.logs import RECORD_ID, RECORD_ID_SCHEMA
from tidemill.operators.merging import net_count
from tidemill.operators.transactions import decode_transactions
from tidemill.storage import cached
from tidemill.streaming.job import StreamJob
from tidemill.streaming.spans import TimeSpan


class LastClickAttribution(StreamJob):
    """Attributes each transaction to the customer's last click within the attribution window.

    Expects the output of ``combine``. Spark's built-in stream-stream join would pair every transaction
    of a high-volume customer with all their recent clicks. This job instead stores both event types in
    ``timeline`` and reprocesses only the time range that a micro-batch can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger_seconds: int = MINUTE,
        window_seconds: int = 30 * MINUTE,
    ):
        super().__init__(spark, folder, trigger_seconds)
        self.within_seconds = window_seconds
        self.timeline = self.table("timeline", TOUCHPOINTS_SCHEMA)
        self.credits = self.table("credits", ATTRIBUTION_SCHEMA, merge_credits)

    @staticmethod
    def combine(
        transaction_messages: DataFrame, click_messages: DataFrame
    ) -> DataFrame:
        return build_touchpoints(
            decode_transactions(transaction_messages, ["custid"]), click_messages
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.timeline.write(batch_df, batch_id)
        touchpoints = self.timeline.read(since=batch_id)
        # A new click can change the attribution of later purchases; a new purchase needs earlier clicks.
        affected_span = TimeSpan.of(touchpoints, "arrived_at").widened(
            seconds_after=self.within_seconds
        )
        scan_span = affected_span.widened(seconds_before=self.within_seconds)
        stored_touchpoints = self.timeline.read(before=batch_id).filter(
            scan_span.holds("arrived_at")
            & (affected_span.holds("arrived_at") | ~F.col("is_purchase"))
        )
        if not stored_touchpoints.isEmpty():
            batch_customers = LookupTable(
                touchpoints.select("custid").distinct(), "custid"
            )
            touchpoints = touchpoints.unionByName(
                batch_customers.join(stored_touchpoints, "left_semi")
            )
        self.credits.write(
            attribute_to_last_click(touchpoints, self.within_seconds), batch_id
        )

    def report(self) -> DataFrame:
        """Return each transaction with its attributed click's time and text, or nulls if unattributed."""
        click_at = F.col("click.arrived_at").alias("click_at")
        return self.credits.read().select(
            *RECORD_ID, "custid", click_at, "click.click_text"
        )


class LateHistoryMatch(StreamJob):
    """Buffers transactions of unknown customers until their first history row is loaded.

    Expects the output of ``combine``. A customer becomes known in exactly one micro-batch, which moves
    all their transactions out of ``held``. Later transactions are never buffered, so each is written to
    ``released`` at most once. A micro-batch reads stored rows only for the customers it contains.
    """

    _TRANSACTIONS = f"{RECORD_ID_SCHEMA}, custid bigint, arrived_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: KeyedTable,
        trigger_seconds: int = MINUTE,
    ):
        super().__init__(spark, folder, trigger_seconds)
        self.customers = customers
        self.first_loads = self.table(
            "first_loads", "custid bigint, loaded_at timestamp", _earliest_loads
        )
        self.held = self.table("held", f"{self._TRANSACTIONS}, held bigint", net_count)
        self.released = self.table("released", self._TRANSACTIONS)

    @staticmethod
    def combine(
        transaction_messages: DataFrame, history_appends: DataFrame
    ) -> DataFrame:
        loads = history_appends.select(F.col("custno").alias("custid"), "loaded_at")
        transactions = decode_transactions(transaction_messages, ["custid"])
        return transactions.unionByName(loads, allowMissingColumns=True).dropna(
            subset="custid"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.customers.join(batch_df, "left_anti")) as unmatched:
            keys = LookupKeys(unmatched, "custid")
            is_loaded = F.col("loaded_at").isNotNull()
            has_loads = not unmatched.filter(is_loaded).isEmpty()
            if has_loads:
                self.first_loads.write(unmatched.filter(is_loaded), batch_id)
            lookup = LookupTable(self.first_loads.read(only=keys.keep), "custid")
            incoming = lookup.join(
                unmatched.filter(~is_loaded).drop("loaded_at"), "left"
            ).withColumn("held", F.lit(1))

            released, held = incoming.filter(is_loaded), incoming.filter(~is_loaded)
            if has_loads and self.held.has_loads():
                matched = lookup.join(self.held.read(before=batch_id, only=keys.keep))
                released, held = released.unionByName(matched), held.unionByName(
                    matched.withColumn("held", F.lit(-1))
                )
            self.write_all(batch_id, (self.released, released), (self.held, held))

    def report(self) -> DataFrame:
        """Return transactions of initially unknown customers with their ``status`` and earliest match time.

        Load times are joined at report time, so they are correct even if history rows arrive out of order.
        """
        first_loads = LookupTable(self.first_loads.read(), "custid")
        status = F.when(
            F.col("loaded_at") <= F.col("arrived_at"), "on_arrival"
        ).otherwise("released")
        matched = first_loads.join(self.released.read()).select(
            *RECORD_ID,
            "custid",
            status.alias("status"),
            F.greatest("loaded_at", "arrived_at").alias("matched_at"),
        )
        return matched.union(
            self.held.read().select(*RECORD_ID, "custid", F.lit("waiting"), F.lit(None))
        )


def _earliest_loads(loads: DataFrame) -> DataFrame:
    return loads.groupBy("custid").agg(F.min("loaded_at").alias("loaded_at"))
