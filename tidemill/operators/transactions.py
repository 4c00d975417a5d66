"""Decode transaction messages and compute event-time totals and lateness metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.documents import (
    accepted_documents,
    is_accepted,
    json_integer,
    json_number,
    may_be_reformatted_number,
    parse_document_list,
    parse_object,
)
from tidemill.functions.times import MINUTE, add_seconds, event_time, floor_time
from tidemill.operators.logs import MESSAGE_ID, RECORD_ID

# The fields of a transaction document and their declared types.
FIELD_TYPES = {
    "custid": "bigint",
    "firstname": "string",
    "city": "string",
    "transactamt": "double",
    "createdt": "string",
    "updts": "string",
}
CORE_FIELDS = ("custid", "city", "firstname", "transactamt")

_JSON_KINDS = {
    "bigint": ["integer"],
    "double": ["integer", "fraction"],
    "string": ["string"],
}
FIELD_KINDS = {name: _JSON_KINDS[data_type] for name, data_type in FIELD_TYPES.items()}

_VARIANT_CONVERTERS = {"bigint": json_integer, "double": json_number}


def decode_transactions(
    messages: DataFrame,
    fields: Sequence[str] = CORE_FIELDS,
    *,
    keep_malformed: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per transaction with its log position, ``arrived_at`` and the requested ``fields``.

    Missing fields and numbers of the wrong JSON type become null without affecting other fields. A malformed
    message is dropped or, with ``keep_malformed``, produces one row of nulls flagged as ``malformed``.
    With ``keep_empty``, any message that would produce no rows produces one with null ``pos`` and ``fields``.
    """
    strict_parse, fast_path, fallback, documents, field_exprs = (
        _build_decode_expressions(tuple(fields))
    )
    if keep_malformed:
        documents = F.coalesce(documents, F.array(F.lit(None)))
        field_exprs += (
            (F.col("usual").isNull() & F.col("document").isNull()).alias("malformed"),
        )
    parsed = (
        messages.withColumn("quick", strict_parse)
        .withColumn("usual", fast_path)
        .withColumn("unusual", fallback)
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = parsed.select(
        *MESSAGE_ID, "arrived_at", "usual", explode(documents).alias("pos", "document")
    )
    return exploded.select(*RECORD_ID, "arrived_at", *field_exprs)


@cache
def _build_decode_expressions(
    fields: tuple[str, ...],
) -> tuple[Column, Column, Column, Column, tuple[Column, ...]]:
    """Build the expressions for ``decode_transactions``, cached because a stream needs them on every trigger.

    The fast path (``usual``) handles a single object with the declared types in one parse. Other messages use the
    fallback (``unusual``), which parses a list and validates each number. No step uses a lambda function, which
    would exclude the explode from whole-stage code generation.
    """
    message, strict_parse, fast_path, document = map(
        F.col, ("msg_value", "quick", "usual", "document")
    )
    verbatim_checks = (
        ~may_be_reformatted_number(strict_parse[name])
        for name in fields
        if FIELD_TYPES[name] == "string"
    )
    is_fast_path = fast_path.isNotNull()
    converters = {
        name: _VARIANT_CONVERTERS[FIELD_TYPES[name]]
        for name in fields
        if FIELD_TYPES[name] in _VARIANT_CONVERTERS
    }
    strict_schema = ", ".join(f"{name} {FIELD_TYPES[name]}" for name in fields)
    lenient_schema = ", ".join(
        f"{name} {'variant' if name in converters else FIELD_TYPES[name]}"
        for name in fields
    )

    def decode_field(name: str) -> Column:
        fallback_value = (
            converters[name](document[name]) if name in converters else document[name]
        )
        return (
            F.when(is_fast_path, fast_path[name]).otherwise(fallback_value).alias(name)
        )

    return (
        parse_object(message, strict_schema),
        F.when(reduce(and_, verbatim_checks, is_accepted(strict_parse)), strict_parse),
        F.when(
            ~is_fast_path, parse_document_list(message, f"struct<{lenient_schema}>")
        ),
        F.when(is_fast_path, F.array(F.lit(None))).otherwise(
            accepted_documents(F.col("unusual"))
        ),
        tuple(map(decode_field, fields)),
    )


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Replace the string ``updts`` with the timestamp ``updated_at``, which is null for invalid values."""
    return transactions.withColumn("updated_at", event_time(F.col("updts"))).drop(
        "updts"
    )


def is_late(allowed_lateness_seconds: int) -> Column:
    return F.col("arrived_at") > add_seconds("updated_at", allowed_lateness_seconds)


def event_time_totals(
    transactions: DataFrame, allowed_lateness_seconds: int
) -> DataFrame:
    """Count and sum transactions by city and event-time minute, reporting late arrivals separately."""
    late = is_late(allowed_lateness_seconds)
    amount = F.col("transactamt")
    timestamped = transactions.dropna(subset="updated_at")
    return timestamped.groupBy(
        floor_time("updated_at", MINUTE).alias("minute_start"), "city"
    ).agg(
        F.count_if(~late).alias("on_time_n"),
        F.sum(F.when(~late, amount)).alias("on_time_sum"),
        F.count_if(late).alias("late_n"),
        F.sum(F.when(late, amount)).alias("late_sum"),
    )


def arrival_delays(transactions: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the count, total amount and fraction of late transactions for each lateness threshold in seconds.

    Use this to tune the allowed lateness for ``event_time_totals``.
    """
    timestamped = transactions.dropna(subset="updated_at")

    def summarize_lateness(seconds: int) -> Column:
        late = is_late(seconds)
        return F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            F.count_if(late).alias("late_n"),
            F.sum(F.when(late, F.col("transactamt"))).alias("late_sum"),
            F.avg(late.cast("int")).alias("late_share"),
        )

    return timestamped.agg(
        F.array(*map(summarize_lateness, thresholds)).alias("outcomes")
    ).select(F.inline("outcomes"))
