"""Read folders of text files as ``arrived_at, line_text`` rows, and write lines back to text.

``arrived_at`` defaults to the file's modification time. Files whose lines have different arrival times can use
the ``stamped`` format instead: each line starts with its arrival time in epoch microseconds, followed by a tab.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.session import file_stream_options

_BYTE_ORDER_MARK = "\ufeff"


def read_text_folder(
    spark: SparkSession, folder: str, *, stamped: bool = False
) -> DataFrame:
    """Read all lines currently in the folder."""
    return _parse_lines(
        spark.read.option("recursiveFileLookup", True).text(folder), stamped
    )


def stream_text_folder(
    spark: SparkSession, folder: str, *, stamped: bool = False
) -> DataFrame:
    """Stream lines from both existing and newly added files in the folder."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, **file_stream_options(spark)
    )
    return _parse_lines(reader.text(folder), stamped)


def write_text_folder(lines_df: DataFrame, folder: str) -> None:
    """Write ``line_text`` to plain text files in a new folder, so that it round-trips unchanged."""
    text = F.col("line_text")
    # Readers strip one byte order mark (BOM) from the start of a file, so add another if its first line starts with one.
    is_first_row = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    bom_prefix = F.when(
        F.col("opens_file") & text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    escaped_df = lines_df.withColumn("opens_file", is_first_row).select(
        F.concat(bom_prefix, text)
    )
    escaped_df.write.option("maxRecordsPerFile", 0).text(folder)


def format_timestamped_line() -> Column:
    """Serialize ``arrived_at`` and ``line_text`` as a line in the ``stamped`` format."""
    return F.concat(
        F.unix_micros("arrived_at").cast("string"), F.lit("\t"), "line_text"
    )


def _parse_lines(raw_df: DataFrame, stamped: bool) -> DataFrame:
    arrived_at = F.col("_metadata.file_modification_time")
    text = F.col("value")
    if stamped:
        timestamp_prefix = F.substring_index(text, "\t", 1)
        micros = F.when(text.contains("\t"), timestamp_prefix.try_cast("bigint"))
        arrived_at = F.coalesce(F.timestamp_micros(micros), arrived_at)
        text = F.when(micros.isNull(), text).otherwise(
            F.substr(text, F.length(timestamp_prefix) + 2)
        )
    return raw_df.select(arrived_at.alias("arrived_at"), text.alias("line_text"))
