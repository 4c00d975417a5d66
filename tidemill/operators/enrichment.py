"""Enrichment of transactions with stored customer history.

The join key is the customer, so a transaction fans out to one pair per history row of its customer, and its
amount counts once per pair. Only ``pairs`` builds the full join. Totals multiply by the customer's history
row count instead, and indexes join only the customer's latest transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import HOUR, SECOND, batch_start, floor_time
from tidemill.operators.history import HistoryLookup
from tidemill.operators.joins import LookupTable
from tidemill.operators.keyed import KeyedTable
from tidemill.operators.logs import LOG_POSITION_SCHEMA, RECORD_ID, log_position
from tidemill.operators.merging import latest_by_key
from tidemill.operators.sieves import bloom_prefilter
from tidemill.operators.transactions import CORE_FIELDS
from tidemill.session import target_parallelism

PAIR_COLUMNS = ["txnno", "custid", "city", "firstname", "amount", "transactamt"]
PAIRS_SCHEMA = "txnno bigint, custid bigint, city string, firstname string, amount double, transactamt double"
DOCUMENTS_SCHEMA = f"{PAIRS_SCHEMA}, {LOG_POSITION_SCHEMA}"
CITY_TOTALS_SCHEMA = "batch_start timestamp, city string, transactsum double"

# Last write wins, in log order. For duplicate txnno values in history, the highest amount breaks the tie.
DOCUMENT_ORDER = ["log_position", "amount"]

MISSING_KEY_REASON = "no_txnno"

WeightsTable = LookupTable | KeyedTable


def is_visible() -> Column:
    """Return whether a pair's history row had been loaded when its transaction's batch began."""
    return F.col("log_position.second") >= F.col("visible_from")


def pairs(
    transactions: DataFrame, history: HistoryLookup, batch_seconds: int
) -> DataFrame:
    """Join each transaction to every visible history row of its customer."""
    batched = transactions.select(
        batch_start(batch_seconds), *CORE_FIELDS, log_position()
    )
    # The join has a high fan-out, so repartition the transactions evenly beforehand.
    joined = history.by_customer.join(
        batched.repartition(target_parallelism(batched.sparkSession), "log_position")
    )
    return joined.filter(is_visible()).select("batch_start", *PAIR_COLUMNS)


def find_unmatched_transactions(
    transactions: DataFrame, weights: WeightsTable
) -> DataFrame:
    """Return the transactions that match no history row, with the ``reason``."""
    unmatched = weights.join(transactions, "left_anti")
    reason = F.when(F.col("custid").isNull(), "no_custid").otherwise("no_history")
    return unmatched.select(
        *RECORD_ID, "custid", "city", "transactamt", reason.alias("reason")
    )


def compare_city_totals(
    transactions: DataFrame, weights: WeightsTable, batch_seconds: int
) -> DataFrame:
    """Return totals per batch and city, both over the joined pairs and counting each matched transaction once."""
    spend = transactions.select(
        batch_start(batch_seconds), "city", "custid", "transactamt"
    )
    return (
        weights.join(spend)
        .groupBy("batch_start", "city")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("weight").alias("joined_rows"),
            F.sum("transactamt").alias("once_sum"),
            F.sum(F.col("transactamt") * F.col("weight")).alias("joined_sum"),
        )
    )


def city_totals(
    transactions: DataFrame,
    weights: WeightsTable,
    batch_seconds: int,
    *,
    count_once: bool = False,
) -> DataFrame:
    """Return ``transactsum`` per batch and city over the pairs, or over the matched transactions if ``count_once``."""
    total = F.col("once_sum" if count_once else "joined_sum").alias("transactsum")
    return compare_city_totals(transactions, weights, batch_seconds).select(
        "batch_start", "city", total
    )


def roll_up_city_totals(totals: DataFrame) -> DataFrame:
    """Aggregate city totals by hour and city, by hour, by city and overall, with distinct batch counts."""
    hourly = totals.withColumn("hour_start", floor_time("batch_start", HOUR))
    grain = F.get(
        F.lit(["hour_city", "hour", "city", "all"]), F.col("level").cast("int")
    )
    cube = hourly.cube("hour_start", "city").agg(
        F.grouping_id().alias("level"),
        F.sum("transactsum").alias("transactsum"),
        F.count_distinct("batch_start").alias("batches"),
    )
    return cube.select(
        grain.alias("grain"), "hour_start", "city", "transactsum", "batches"
    )


def build_index_documents(transactions: DataFrame, history: HistoryLookup) -> DataFrame:
    """Return the final pair to upsert into the index for each ``txnno`` key that the transactions affect."""
    latest = _get_latest_records(
        transactions.select(*CORE_FIELDS, log_position()), "custid", ["log_position"]
    )
    keyed_pairs = (
        history.by_customer.join(latest).dropna(subset="txnno").filter(is_visible())
    )
    return merge_documents(keyed_pairs.select(*PAIR_COLUMNS, "log_position"))


def prefilter_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the transactions in each customer's latest second, plus any Bloom filter false positives.

    No other transaction can end up in an index. Without this filter, every task that sees a customer shuffles
    a full transaction row, so the cost per customer grows with the backlog. Here they shuffle only the timestamp.
    """
    with_second = transactions.withColumn("second", F.unix_seconds("arrived_at"))
    return bloom_prefilter(
        with_second, with_second.groupBy("custid").agg(F.max("second").alias("second"))
    ).drop("second")


def merge_documents(documents: DataFrame) -> DataFrame:
    return _get_latest_records(documents, "txnno", DOCUMENT_ORDER)


def _get_latest_records(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    # Rows that tie on ``order`` are duplicates; the other columns are added only to make the whole row the sort key.
    return latest_by_key(
        df, [key], [*order, *(name for name in df.columns if name not in (key, *order))]
    )


def overlong_reason(max_length: int) -> Column:
    """Return the rejection reason for the first text field over ``max_length`` characters, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.length(name) > max_length, f"{name}_too_long")
            for name in ("city", "firstname")
        )
    )


def find_rejected_pair_sides(
    transactions: DataFrame,
    history: HistoryLookup,
    batch_seconds: int = SECOND,
    max_length: int | None = None,
) -> DataFrame:
    """Return both sides of the pairs rejected for a null ``txnno`` or text over ``max_length``, with the ``reason``.

    A customer with many rows on both sides can produce more rejected pairs than there are rows in all the
    tables combined. To avoid that fan-out, each rejected transaction (with its ``pairs`` count) and each
    matching history row is returned only once per reason.
    """
    rejections = [
        F.struct(
            F.lit(MISSING_KEY_REASON).alias("reason"), F.col("keyless").alias("pairs")
        )
    ]
    if max_length is not None:
        keyed_count = F.col("weight") - F.col("keyless")
        rejections.append(
            F.struct(
                overlong_reason(max_length).alias("reason"), keyed_count.alias("pairs")
            )
        )
    weighted = history.weights.join(
        transactions.select(*CORE_FIELDS, batch_start(batch_seconds), log_position())
    )
    exploded = weighted.select(
        *CORE_FIELDS, "log_position", F.inline(F.array(*rejections))
    )
    rejected = exploded.filter(F.col("reason").isNotNull() & (F.col("pairs") > 0))

    matched_history = history.by_customer.join(
        rejected.select("custid", "reason").distinct()
    )
    matched_history = matched_history.filter(
        F.col("txnno").isNull() == (F.col("reason") == MISSING_KEY_REASON)
    )
    return rejected.unionByName(matched_history, allowMissingColumns=True)
