"""Customer views derived from transactions: current state, city history, spending and last-click attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import add_seconds
from tidemill.operators.logs import (
    LOG_POSITION_SCHEMA,
    MESSAGE_ID,
    RECORD_ID,
    RECORD_ID_SCHEMA,
    log_position,
)
from tidemill.operators.merging import latest_by_key
from tidemill.operators.scans import OrderedRows

CUSTOMER_STATE_SCHEMA = f"custid bigint, firstname string, city string, transactamt double, updated_at timestamp, {LOG_POSITION_SCHEMA}"
TOUCHPOINTS_SCHEMA = f"custid bigint, arrived_at timestamp, is_purchase boolean, {RECORD_ID_SCHEMA}, click_text string"
ATTRIBUTION_SCHEMA = (
    f"{RECORD_ID_SCHEMA}, custid bigint, "
    "click struct<arrived_at timestamp, topic string, partition_no bigint, msg_offset bigint, click_text string>"
)


def merge_states(states: DataFrame) -> DataFrame:
    """Return each customer's latest row by event time, so a late-arriving update never overwrites newer state."""
    return latest_by_key(states, ["custid"], ["updated_at", "log_position"])


def city_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's city, with validity intervals in event time."""
    events = transactions.select(
        "custid", "city", "updated_at", log_position()
    ).dropna()
    ordered = OrderedRows.in_ranges(events, ["custid"], ["updated_at", "log_position"])
    with_lag_lead = ordered.scan(
        previous={"came_from": F.col("city")},
        following={"next_at": F.col("updated_at")},
    )
    city_changed = ~F.col("city").eqNullSafe(F.col("came_from"))
    versioned = with_lag_lead.scan(running={"version": city_changed.cast("int")}).rows
    is_closed = F.count("next_at") == F.count("*")
    return versioned.groupBy("custid", "version", "city").agg(
        F.min("updated_at").alias("valid_from"),
        F.when(is_closed, F.max("next_at")).alias("valid_to"),
        F.count("*").alias("transactions"),
    )


def compare_spend_to_history(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Return each customer's current and historical spending, and their status: new, returning or dormant."""
    current = transactions.select(
        "custid", F.col("transactamt").alias("amount"), F.lit(True).alias("is_current")
    )
    combined = current.union(history.select("custno", "amount", F.lit(False))).dropna(
        subset="custid"
    )
    is_current = F.col("is_current")
    amount = F.col("amount")
    totals = combined.groupBy("custid").agg(
        F.count_if(is_current).alias("current_n"),
        F.sum(F.when(is_current, amount)).alias("current_sum"),
        F.count_if(~is_current).alias("history_n"),
        F.sum(F.when(~is_current, amount)).alias("history_sum"),
    )
    status = F.when(F.col("history_n") == 0, "new").when(
        F.col("current_n") == 0, "dormant"
    )
    return totals.withColumn("status", status.otherwise("returning"))


def build_touchpoints(transactions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union purchases and clicks into one timeline. A click matches a customer only if its key is exactly their id."""
    customer_id = F.col("msg_key").try_cast("bigint")
    click_events = clicks.filter(customer_id.cast("string") == F.col("msg_key")).select(
        customer_id.alias("custid"),
        "arrived_at",
        F.lit(False).alias("is_purchase"),
        *MESSAGE_ID,
        F.lit(0).alias("pos"),
        F.col("msg_value").alias("click_text"),
    )
    purchases = transactions.dropna(subset="custid")
    return click_events.union(
        purchases.select("custid", "arrived_at", F.lit(True), *RECORD_ID, F.lit(None))
    )


def attribute_to_last_click(touchpoints: DataFrame, lookback_seconds: int) -> DataFrame:
    """Attribute each purchase to the customer's latest ``click`` in the preceding ``lookback_seconds``.

    Takes the output of ``build_touchpoints``. The last click is forward-filled along the timeline, which
    avoids joining purchases to all their candidate clicks.
    """
    ordered = OrderedRows.in_ranges(
        touchpoints, ["custid"], ["arrived_at", "is_purchase", *RECORD_ID]
    )
    click = F.when(
        ~F.col("is_purchase"), F.struct("arrived_at", *MESSAGE_ID, "click_text")
    )
    purchases = ordered.scan(previous={"click": click}).rows.filter("is_purchase")
    is_in_window = F.col("arrived_at") <= add_seconds(
        "click.arrived_at", lookback_seconds
    )
    return purchases.select(
        *RECORD_ID, "custid", F.when(is_in_window, F.col("click")).alias("click")
    )


def merge_credits(credits: DataFrame) -> DataFrame:
    """Keep the latest attributed click per purchase. A late-arriving click replaces an older one, never a newer one."""
    return latest_by_key(credits, RECORD_ID, ["click"])
