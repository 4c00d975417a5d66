"""Kafka and socket streaming sources, and a common address format for all sources.

A source is identified by an address:

=========================== =================================================
``kafka://host:port,...``   topics on Kafka brokers
``socket://host:port``      lines from a TCP socket
``text:FOLDER``             text files in a watched folder
``stamped:FOLDER``          the same, with an arrival time on every line
any other path              a stored feed as Parquet, which may keep growing
=========================== =================================================
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import add_seconds, batch_start
from tidemill.sources.tables import LINES_SCHEMA, MESSAGES_SCHEMA, stream_parquet
from tidemill.sources.text_files import stream_text_folder

# Kafka's sentinel values for the earliest and latest offsets of a partition.
_OFFSET_SENTINELS = {"earliest": -2, "latest": -1}


def kafka_options(
    brokers: str,
    topics: Sequence[str],
    start: str = "earliest",
    extra_options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build Kafka reader options for a subscription. ``start`` is ignored once the job has a checkpoint."""
    if not topics:
        raise ValueError("a Kafka source needs at least one topic")
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": start,
        **(extra_options or {}),
    }


def kafka_start_offsets(
    committed: Mapping[tuple[str, int], int],
    partition_counts: Mapping[str, int],
    fallback: str = "earliest",
) -> str:
    """Build ``startingOffsets`` JSON from committed offsets, using ``fallback`` for partitions without a commit.

    Spark requires an offset for every partition, so ``partition_counts`` gives the number in each topic.
    """
    if fallback not in _OFFSET_SENTINELS:
        raise ValueError(
            f"a partition without a commit starts at one of {list(_OFFSET_SENTINELS)}, not {fallback!r}"
        )
    offsets = {
        topic: {
            partition: committed.get((topic, partition), _OFFSET_SENTINELS[fallback])
            for partition in range(count)
        }
        for topic, count in partition_counts.items()
    }
    return json.dumps(offsets)


def parse_kafka_records(
    records_df: DataFrame, *, broker_time: bool = False
) -> DataFrame:
    """Convert records from Spark's Kafka source to the message log schema.

    ``arrived_at`` is the start time of the trigger that reads the message. Spark checkpoints that time with
    the trigger's offsets, so it is stable on replay. With ``broker_time``, the record's own timestamp is used,
    which spreads a backlog over the batches in which it was produced.
    """
    return records_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        (F.col("timestamp") if broker_time else F.current_timestamp()).alias(
            "arrived_at"
        ),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def processing_time_lines(
    stream_df: DataFrame, text_column: str = "value"
) -> DataFrame:
    """Convert a text stream to lines, using the trigger's processing time as ``arrived_at``."""
    return stream_df.select(
        F.current_timestamp().alias("arrived_at"), F.col(text_column).alias("line_text")
    )


def rebase_lines_to_now(
    stream_df: DataFrame, stored_df: DataFrame, batch_seconds: int
) -> DataFrame:
    """Shift the timestamps in a stream of the ``stored_df`` lines so that their first batch is the current one.

    Intervals between lines are preserved, so batch assignment does not depend on trigger boundaries.
    The stream is not throttled to wall-clock time. Null timestamps default to the current time.
    """
    now = int(time.time())
    (first_batch,) = stored_df.agg(
        F.unix_seconds(F.min(batch_start(batch_seconds)))
    ).first()
    shifted_time = add_seconds(
        "arrived_at",
        0 if first_batch is None else now - now % batch_seconds - first_batch,
    )
    return stream_df.select(
        F.coalesce(shifted_time, F.timestamp_seconds(F.lit(now))).alias("arrived_at"),
        "line_text",
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. Sockets are not replayable, so in-flight lines are lost in a crash."""
    return processing_time_lines(
        spark.readStream.format("socket").options(host=host, port=port).load()
    )


def open_messages(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] = (),
    *,
    start: str = "earliest",
    broker_time: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream messages from Kafka or a stored log. ``options`` are passed to the Kafka reader."""
    scheme, _, location = address.partition(":")
    if scheme == "kafka":
        # Spark only splits a busy Kafka partition across several tasks if minPartitions is set.
        extra_options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **(options or {}),
        }
        reader_options = kafka_options(
            location.removeprefix("//"), topics, start, extra_options
        )
        records_df = spark.readStream.format("kafka").options(**reader_options).load()
        return parse_kafka_records(records_df, broker_time=broker_time)
    if scheme in ("socket", "text", "stamped"):
        raise ValueError(f"{address} gives lines, which have no topics or offsets")
    messages_df = stream_parquet(spark, address, MESSAGES_SCHEMA)
    return messages_df.filter(F.col("topic").isin(*topics)) if topics else messages_df


def open_lines(
    spark: SparkSession, address: str, topics: Sequence[str] = (), **kafka
) -> DataFrame:
    """Stream lines from any source. For Kafka, the remaining arguments are passed to ``open_messages``."""
    scheme, _, location = address.partition(":")
    if scheme == "kafka":
        messages_df = open_messages(spark, address, topics, **kafka)
        return messages_df.select("arrived_at", F.col("msg_value").alias("line_text"))
    if scheme == "socket":
        host, _, port = location.removeprefix("//").rpartition(":")
        if not host or not port.isdigit():
            raise ValueError(f"expected socket://host:port, not {address}")
        return socket_lines(spark, host, int(port))
    if scheme in ("text", "stamped"):
        return stream_text_folder(spark, location, stamped=scheme == "stamped")
    return stream_parquet(spark, address, LINES_SCHEMA)
