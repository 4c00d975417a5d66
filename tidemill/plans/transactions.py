"""Query plans for the transaction log that do not use the transaction history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.times import DAY, HOUR, MINUTE, SECOND
from tidemill.operators.customers import city_history
from tidemill.operators.payloads import detect_schema_drift
from tidemill.operators.sketches import quantiles_by_key
from tidemill.operators.transactions import (
    FIELD_KINDS,
    arrival_delays,
    decode_transactions,
    with_event_time,
)
from tidemill.sources.replay import Replay
from tidemill.sources.tables import read_table, stream_table
from tidemill.storage import new_work_folder
from tidemill.streaming.batch_sql import BatchSql
from tidemill.streaming.stream_joins import LastClickAttribution
from tidemill.streaming.transactions import CustomerStates, EventTimeTotals, RetryDedup

TOP_CUSTOMERS_BY_CITY = """
SELECT city, count(*) AS customers, max(total) AS top_total
FROM (
    SELECT city, custid, sum(transactamt) AS total
    FROM transactions
    WHERE custid IS NOT NULL AND transactamt IS NOT NULL
    GROUP BY city, custid
) AS customer_totals
GROUP BY city
"""


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "txn_messages")


def txn_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message permissively: a malformed one becomes a flagged row of nulls."""
    return decode_transactions(
        _read_messages(spark, data_dir), keep_malformed=True
    ).drop("arrived_at")


def txn_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, null, mistyped and undeclared fields per hour."""
    return detect_schema_drift(_read_messages(spark, data_dir), FIELD_KINDS)


def txn_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 transaction amounts per city."""
    amounts = decode_transactions(
        _read_messages(spark, data_dir), ["city", "transactamt"]
    )
    return quantiles_by_key(
        amounts, ["city"], "transactamt", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def customer_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's city history with validity intervals (SCD Type 2)."""
    transactions = decode_transactions(
        _read_messages(spark, data_dir), ["custid", "city", "updts"]
    )
    return city_history(with_event_time(transactions))


def customer_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table with the latest record for each customer."""
    job = CustomerStates(spark, new_work_folder(spark, "customer-states"))
    job.drain(_stream_messages(spark, data_dir))
    return job.customers.read().drop("log_position")


def txn_event_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into city totals per event-time minute, separating transactions over ten minutes late."""
    job = EventTimeTotals(spark, new_work_folder(spark, "event-time-totals"))
    job.drain(_stream_messages(spark, data_dir))
    return job.totals.read()


def txn_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late transactions and sum their amounts for allowed-lateness thresholds from a second to a day."""
    transactions = with_event_time(
        decode_transactions(_read_messages(spark, data_dir), ["transactamt", "updts"])
    )
    return arrival_delays(
        transactions, [SECOND, 10 * SECOND, MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY]
    )


def txn_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried messages, stopping and restarting the job halfway through the log."""
    work_dir = new_work_folder(spark, "retry-dedup")
    with Replay.in_halves(read_table(spark, data_dir, "txn_messages")) as replay:
        while replay.deliver():
            job = RetryDedup(spark, work_dir)
            job.drain(replay.stream())
    job.messages.compact()
    return job.messages.read()


def txn_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs and attribute each transaction to its customer's last click in the preceding 30 minutes."""
    job = LastClickAttribution(spark, new_work_folder(spark, "last-click"))
    job.drain(
        job.combine(
            _stream_messages(spark, data_dir),
            stream_table(spark, data_dir, "click_messages"),
        )
    )
    return job.report()


def batch_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = TOP_CUSTOMERS_BY_CITY,
    view: str = "transactions",
    batch_seconds: int = HOUR,
) -> DataFrame:
    """Stream the decoded log and run a SQL statement on each batch independently."""
    transactions = decode_transactions(_stream_messages(spark, data_dir))
    job = BatchSql(
        spark,
        new_work_folder(spark, "batch-sql"),
        transactions.schema,
        statement,
        view,
        batch_seconds,
    )
    job.drain(transactions)
    return job.report()
