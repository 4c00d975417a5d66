"""Streaming transaction jobs that do not depend on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import MINUTE
from tidemill.operators.customers import CUSTOMER_STATE_SCHEMA, merge_states
from tidemill.operators.logs import RECORD_ID_SCHEMA, collapse_retries, log_position
from tidemill.operators.transactions import (
    CORE_FIELDS,
    decode_transactions,
    event_time_totals,
    is_late,
    with_event_time,
)
from tidemill.sources.tables import MESSAGES_SCHEMA
from tidemill.storage import cached
from tidemill.streaming.job import StreamJob


class RetryDedup(StreamJob):
    """Deduplicates messages into ``messages``, regardless of how far apart the duplicates arrive.

    Each micro-batch writes only its own distinct messages. Duplicates across micro-batches are merged on
    read or during compaction, which avoids a per-batch lookup against the full log.
    """

    def __init__(self, spark: SparkSession, folder: str, trigger_seconds: int = 1):
        super().__init__(spark, folder, trigger_seconds)
        self.messages = self.table(
            "messages", f"{MESSAGES_SCHEMA}, copies bigint", collapse_retries
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset="msg_value").withColumn("copies", F.lit(1))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.write(batch_df, batch_id)


class CustomerStates(StreamJob):
    """Upserts each customer's latest transaction, by event time, into ``customers``."""

    def __init__(self, spark: SparkSession, folder: str, trigger_seconds: int = 1):
        super().__init__(spark, folder, trigger_seconds)
        self.customers = self.table("customers", CUSTOMER_STATE_SCHEMA, merge_states)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        transactions = with_event_time(
            decode_transactions(batch_df, (*CORE_FIELDS, "updts"))
        )
        self.customers.write(
            transactions.dropna(subset="custid").select("*", log_position()), batch_id
        )


class EventTimeTotals(StreamJob):
    """Aggregates transactions by city and event-time minute, and copies late arrivals to ``late``.

    Lateness is based on each row's event and arrival times rather than a watermark, so it is
    deterministic on replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger_seconds: int = 1,
        allowed_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, folder, trigger_seconds)
        self.allowed_seconds = allowed_seconds
        self.totals = self.summed_table(
            "totals",
            "minute_start timestamp, city string",
            "on_time_n bigint, on_time_sum double, late_n bigint, late_sum double",
        )
        self.late = self.table(
            "late",
            f"{RECORD_ID_SCHEMA}, arrived_at timestamp, updated_at timestamp, "
            "custid bigint, city string, firstname string, transactamt double",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            with_event_time(decode_transactions(batch_df, (*CORE_FIELDS, "updts")))
        ) as transactions:
            totals = event_time_totals(transactions, self.allowed_seconds)
            late = transactions.filter(is_late(self.allowed_seconds))
            self.write_all(batch_id, (self.totals, totals), (self.late, late))
