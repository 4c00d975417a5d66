"""Plain text output partitioned by batch."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.session import session_settings, target_parallelism
from tidemill.sinks.base import Sink
from tidemill.storage import Location, cached

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    # Stop Hadoop from writing a hidden checksum file for every output file on a local or mounted disk.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class TextBatchSink(Sink):
    """Stores ``batch_start, out_line`` rows as text files under ``batch=<seconds since the epoch>``.

    A write overwrites only the batch partitions present in its input, so the input must contain
    all lines of those batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._newest: int | None = None
        self.path = path

    def write(self, rows: DataFrame, load: int = 0) -> None:
        with cached(
            rows.select(F.unix_seconds("batch_start").alias("batch"), "out_line")
        ) as lines_df:
            min_batch, max_batch = lines_df.agg(F.min("batch"), F.max("batch")).first()
            if min_batch is None:
                return
            max_stored_batch = (
                self._newest_stored(default=min_batch - 1)
                if self._newest is None
                else self._newest
            )
            self._newest = max(max_stored_batch, max_batch)
            # Dynamic overwrite stages partitions and moves them one by one. Append new ones to avoid that cost.
            if min_batch <= max_stored_batch:
                self._save(
                    lines_df.filter(F.col("batch") <= max_stored_batch), "overwrite"
                )
            if max_batch > max_stored_batch:
                self._save(lines_df.filter(F.col("batch") > max_stored_batch), "append")

    def read(self) -> DataFrame:
        if not self._stored_batches():
            return self._spark.range(0).selectExpr(
                "timestamp(NULL) AS batch_start", "'' AS out_line"
            )
        # Cap partition discovery parallelism. By default, Spark starts one listing task per batch folder.
        discovery_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": target_parallelism(
                self._spark
            )
        }
        with session_settings(self._spark, discovery_conf):
            raw_df = self._spark.read.schema("value string, batch bigint").text(
                self.path
            )
        return raw_df.select(
            F.timestamp_seconds("batch").alias("batch_start"),
            F.col("value").alias("out_line"),
        )

    def _save(self, lines_df: DataFrame, mode: str) -> None:
        # Range partitioning writes a small batch to one file and spreads a large one across many tasks.
        partitioned_df = lines_df.repartitionByRange(
            target_parallelism(self._spark), "batch", "out_line"
        )
        partitioned_df.write.mode(mode).options(**_WRITE_OPTIONS).partitionBy(
            "batch"
        ).text(self.path)

    def _newest_stored(self, default: int) -> int:
        # Appending would also commit files left by an interrupted append, so force an overwrite for every batch.
        if Location(self._spark, self.path).holds("_temporary"):
            return sys.maxsize
        return max(self._stored_batches(), default=default)

    def _stored_batches(self) -> list[int]:
        names = Location(self._spark, self.path).names()
        return [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
