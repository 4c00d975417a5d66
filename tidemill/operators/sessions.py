"""Sessionization by inactivity gap, with exact results for out-of-order clicks.

Time is bucketed into slots as long as the gap. A visitor's clicks in one slot always share a session, so
they are pre-aggregated into one *burst* before any shuffle. This avoids skew from hot keys such as crawlers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.text import words
from tidemill.functions.times import HOUR, add_seconds, floor_time
from tidemill.operators.joins import LookupTable

BURSTS_SCHEMA = "visitor string, slot timestamp, session_start timestamp, last_click timestamp, messages bigint"


def aggregate_click_bursts(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the first and last click times and the click count for each visitor and slot."""
    clicks = messages.dropna(subset="msg_key").select(
        F.col("msg_key").alias("visitor"),
        floor_time("arrived_at", gap_seconds).alias("slot"),
        F.col("arrived_at").alias("session_start"),
        F.col("arrived_at").alias("last_click"),
        F.lit(1).alias("messages"),
    )
    return merge_bursts(clicks)


def merge_bursts(bursts: DataFrame, within: str = "slot") -> DataFrame:
    return bursts.groupBy("visitor", within).agg(
        F.min("session_start").alias("session_start"),
        F.max("last_click").alias("last_click"),
        F.sum("messages").alias("messages"),
    )


def sessions(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each visitor's bursts into sessions, splitting on gaps longer than ``gap_seconds``."""
    return merge_bursts(_with_session_id(bursts, gap_seconds), within="session").drop(
        "session"
    )


def purchase_funnel(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Count the sessions reaching each stage of the ordered view, cart, buy funnel, by session start hour.

    A session's first view and last buy are derived from its bursts. Cart events only need to be compared
    with those two timestamps, so no task has to sort a visitor's clicks.
    """
    click_time = F.col("arrived_at")
    action = F.get(words(F.col("msg_value")), 0)
    clicks = messages.dropna(subset="msg_key").select(
        F.col("msg_key").alias("visitor"),
        floor_time(click_time, gap_seconds).alias("slot"),
        click_time,
        action.alias("action"),
    )
    bursts = clicks.groupBy("visitor", "slot").agg(
        F.min(click_time).alias("session_start"),
        F.max(click_time).alias("last_click"),
        F.min(F.when(F.col("action") == "view", click_time)).alias("first_view"),
        F.max(F.when(F.col("action") == "buy", click_time)).alias("last_buy"),
    )
    session_window = Window.partitionBy("visitor", "session")
    session_aggs = {"session_start": F.min, "first_view": F.min, "last_buy": F.max}
    sessionized = _with_session_id(bursts, gap_seconds).withColumns(
        {name: agg(name).over(session_window) for name, agg in session_aggs.items()}
    )
    slots = LookupTable(
        sessionized.select("visitor", "slot", *session_aggs), "visitor", "slot"
    )

    carts = slots.join(clicks.filter(F.col("action") == "cart")).filter(
        click_time > F.col("first_view")
    )
    by_session = slots.rows.unionByName(carts, allowMissingColumns=True).groupBy(
        "visitor", *session_aggs
    )
    session_stages = by_session.agg(F.min(click_time).alias("first_cart"))
    return session_stages.groupBy(
        floor_time("session_start", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("sessions"),
        F.count("first_view").alias("viewed"),
        F.count("first_cart").alias("carted"),
        F.count_if(F.col("last_buy") > F.col("first_cart")).alias("bought"),
    )


def _with_session_id(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    window = Window.partitionBy("visitor").orderBy("slot")
    expiry = add_seconds(F.lag("last_click").over(window), gap_seconds)
    flagged = bursts.withColumn("follows_silence", F.col("session_start") > expiry)
    return flagged.withColumn("session", F.count_if("follows_silence").over(window))
