"""Plans that audit the feeds and message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.documents import ANY_DOCUMENT_SCHEMA
from tidemill.functions.times import MINUTE, SECOND, batch_start
from tidemill.operators import logs, payloads
from tidemill.operators.logs import union_feeds
from tidemill.operators.profiles import RESPONSE_SCHEMA
from tidemill.plans.schedule import BATCH_SECONDS
from tidemill.sinks.folder_table import FolderTable
from tidemill.sources.tables import read_table
from tidemill.storage import new_work_folder

MESSAGE_LOGS = ("click_messages", "txn_messages", "profile_messages")
JSON_SCHEMAS = {
    "txn_messages": ANY_DOCUMENT_SCHEMA,
    "profile_messages": RESPONSE_SCHEMA,
}


def _read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(
        {feed: read_table(spark, data_dir, feed) for feed in MESSAGE_LOGS}
    )


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range consumed per batch and partition for each log."""
    return union_feeds(
        {
            feed: logs.offset_ranges(
                read_table(spark, data_dir, feed), BATCH_SECONDS[feed]
            )
            for feed in MESSAGE_LOGS
        }
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition."""
    return logs.find_offset_gaps(_read_all_messages(spark, data_dir), by=["feed"])


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew and the hottest key in each partition."""
    return logs.compute_partition_skew(_read_all_messages(spark, data_dir), by=["feed"])


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag on every partition where it has committed an offset."""
    return logs.consumer_lag(
        _read_all_messages(spark, data_dir),
        read_table(spark, data_dir, "offset_commits"),
    )


def consumer_lag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition and minute to show whether it is catching up."""
    return logs.lag_timeline(
        _read_all_messages(spark, data_dir),
        read_table(spark, data_dir, "offset_commits"),
        MINUTE,
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group's offset, which would cause it to reprocess messages."""
    return logs.find_commit_rewinds(read_table(spark, data_dir, "offset_commits"))


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys sent to multiple partitions, whose messages therefore have no ordering guarantee."""
    return logs.find_multi_partition_keys(
        _read_all_messages(spark, data_dir), by=["feed"]
    )


def batch_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's batch sizes and the number of empty batches before each, to show bursts and outages."""
    sizes = {
        feed: logs.batch_sizes(read_table(spark, data_dir, feed), BATCH_SECONDS[feed])
        for feed in BATCH_SECONDS
    }
    return logs.with_idle_batches(union_feeds(sizes), by=["feed"])


def payload_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the payload schema of each batch in the JSON logs using only that batch's messages."""
    messages = union_feeds(
        {feed: read_table(spark, data_dir, feed) for feed in JSON_SCHEMAS}
    )
    return payloads.infer_schemas(
        messages.select("*", batch_start(SECOND)), by=["feed", "batch_start"]
    )


def malformed_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine JSON messages that fail to decode, each with a reason, for repair and replay."""
    schema = "feed string, topic string, partition_no bigint, msg_offset bigint, reason string, msg_value string"
    quarantine = FolderTable(spark, new_work_folder(spark, "quarantine"), schema)
    malformed_by_feed = {
        feed: payloads.find_malformed_messages(
            read_table(spark, data_dir, feed), payload_schema
        )
        for feed, payload_schema in JSON_SCHEMAS.items()
    }
    quarantine.write(union_feeds(malformed_by_feed))
    return quarantine.read()
