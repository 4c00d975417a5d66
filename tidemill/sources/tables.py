"""Batch and streaming readers for the stored feeds and warehouse tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.session import file_stream_options
from tidemill.storage import Location

LINES_SCHEMA = "arrived_at timestamp, line_text string"
MESSAGES_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, arrived_at timestamp, "
    "msg_key string, msg_value string"
)
HISTORY = "txnno bigint, custno bigint, amount double, txndate date, category string"
HISTORY_APPENDS_SCHEMA = f"{HISTORY}, loaded_at timestamp"
COMMITS_SCHEMA = "group_id string, topic string, partition_no bigint, next_offset bigint, committed_at timestamp"
REPAIRS_SCHEMA = "topic string, partition_no bigint, msg_offset bigint, repaired_at timestamp, repaired_value string"

SCHEMAS = {
    "course_lines": f"file_id bigint, line_no bigint, {LINES_SCHEMA}",
    "auction_lines": LINES_SCHEMA,
    "weblog_lines": LINES_SCHEMA,
    "click_messages": MESSAGES_SCHEMA,
    "txn_messages": MESSAGES_SCHEMA,
    "profile_messages": MESSAGES_SCHEMA,
    "txn_history": HISTORY,
    "history_appends": HISTORY_APPENDS_SCHEMA,
    "offset_commits": COMMITS_SCHEMA,
    "txn_repairs": REPAIRS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``. The table may be a single Parquet file or a folder of them."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table directly from its files in ``data_dir``, without copying them."""
    return stream_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream a Parquet file or folder, reading a bounded number of bytes per trigger."""
    if Location(spark, path).is_file():
        # The file stream source rejects a single file path, but accepts a glob that matches only that file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(spark), **options)
        .parquet(path)
    )
