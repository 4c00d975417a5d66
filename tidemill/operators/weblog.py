"""Operators for the web server request log, a comma-delimited format with no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import hour_start
from tidemill.operators.records import with_named_fields

# The fields of a request line, in order. All are strings and only the IP address is required.
FIELDS = (
    "username ip dt day month time1 yr hr mt sec tz verb page index fullpage referrer referrer2 statuscd"
).split()

VALIDATED_LINES_SCHEMA = ", ".join(
    [
        "arrived_at timestamp",
        *(f"{name} string" for name in ("line_text", "reason", *FIELDS)),
    ]
)


def validate_requests(lines: DataFrame) -> DataFrame:
    """Parse and validate lines, converting empty fields to null. Invalid lines get a ``reason`` and keep their raw text."""
    field_positions = {name: position for position, name in enumerate(FIELDS)}
    records = with_named_fields(lines, F.split("line_text", ","), field_positions)
    reason = F.when(~F.col("field_count").eqNullSafe(len(FIELDS)), "wrong_width").when(
        F.col("ip") == "", "no_ip"
    )
    fields = (F.expr(f"nullif({name}, '') AS {name}") for name in FIELDS)
    rejected_text = F.when(reason.isNotNull(), F.col("line_text"))
    return records.select(
        "arrived_at", rejected_text.alias("line_text"), reason.alias("reason"), *fields
    )


def valid_requests(lines: DataFrame) -> DataFrame:
    return (
        validate_requests(lines)
        .filter(F.col("reason").isNull())
        .select("arrived_at", *FIELDS)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    return (
        validate_requests(lines)
        .dropna(subset="reason")
        .select("arrived_at", "line_text", "reason")
    )


def page_transitions(requests: DataFrame) -> DataFrame:
    """Return one ``source, target`` row for each request referred by another page of the site."""
    transitions = requests.select(
        F.col("referrer").alias("source"), F.col("page").alias("target")
    )
    source, target = F.col("source"), F.col("target")
    return transitions.filter(
        source.startswith("/") & target.startswith("/") & (source != target)
    )


def visits_by_country(requests: DataFrame, user_index: DataFrame) -> DataFrame:
    """Count requests, users and errors by hour, country and whether the user is in the index."""
    # Pre-aggregate by user and hour so that crawlers and anonymous traffic do not skew the join.
    user_counts = requests.groupBy(hour_start(), "username").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("statuscd").rlike(r"^[45][0-9]{2}\z")).alias("errors"),
    )
    enriched = user_counts.join(
        user_index, F.col("username") == F.col("custid"), "left"
    )
    return enriched.groupBy(
        "hour_start", F.col("custid").isNotNull().alias("known"), "country"
    ).agg(
        F.sum("requests").alias("requests"),
        F.count("username").alias("users"),
        F.sum("errors").alias("errors"),
    )
