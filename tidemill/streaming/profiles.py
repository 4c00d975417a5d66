"""Streaming ingestion of profiles into an index."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.logs import LOG_POSITION_SCHEMA, offset_ranges
from tidemill.operators.merging import latest_by_key
from tidemill.operators.payloads import infer_schemas
from tidemill.operators.profiles import (
    CURATED_SCHEMA,
    CURATED_COLUMNS,
    curate_profiles,
    decode_profiles,
    filter_indexable,
    decode_raw_profiles,
)
from tidemill.session import run_concurrently
from tidemill.sinks.base import Sink
from tidemill.sinks.console import ConsoleSink
from tidemill.sinks.folder_table import FolderTable
from tidemill.sinks.mirrors import build_merging_sink
from tidemill.storage import cached
from tidemill.streaming.job import StreamJob


def build_profile_documents(messages: DataFrame, clock: Column) -> DataFrame:
    """Build an index document for each indexable profile that passes the age check as of ``clock``."""
    curated = curate_profiles(filter_indexable(decode_profiles(messages)), clock)
    return curated.select(*CURATED_COLUMNS, "log_position", F.lit(1).alias("version"))


def merge_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per username by log position, with ``version`` counting the merged profiles."""
    return latest_by_key(documents, ["custid"], ["log_position"], summed=["version"])


def profile_index_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the curated profiles table, keyed by ``custid``. An older profile never overwrites a newer one."""
    return FolderTable(
        spark,
        path,
        f"{CURATED_SCHEMA}, {LOG_POSITION_SCHEMA}, version bigint",
        merge_documents,
    )


class ProfileIngestion(StreamJob):
    """Flattens and cleans profiles, then upserts those that meet the minimum age into ``index`` by username.

    Ages are evaluated as of ``clock``. It defaults to the trigger's start time, which Spark checkpoints
    with the trigger's offsets, so a replay writes identical documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_seconds: int = 1,
        *,
        index: Sink | None = None,
        clock: datetime | None = None,
        preview: bool = False,
    ):
        super().__init__(spark, folder, batch_seconds)
        self.batch_seconds = batch_seconds
        self.clock = clock
        self.preview = preview
        self.offsets = self.offsets_table()
        index_table = profile_index_table(spark, f"{folder}/index")
        self.index = build_merging_sink(
            index_table, index, "custid", "log_position.second"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "clock", F.lit(self.clock) if self.clock else F.current_timestamp()
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        write_offsets = partial(
            self.offsets.write, offset_ranges(df, self.batch_seconds), trigger_id
        )
        run_concurrently(
            self.spark, partial(self._upsert, df, trigger_id), write_offsets
        )

    def _upsert(self, df: DataFrame, trigger_id: int) -> None:
        with cached(
            merge_documents(build_profile_documents(df, F.col("clock")))
        ) as documents:
            if self.preview:
                ConsoleSink("Inferred schema", None, ["path"]).write(
                    infer_schemas(df, by=()), trigger_id
                )
                ConsoleSink("Raw profiles", 10, schema=True).write(
                    decode_raw_profiles(df), trigger_id
                )
                ConsoleSink("Curated profiles", 5, schema=True).write(
                    documents.select(*CURATED_COLUMNS), trigger_id
                )
            if documents.count():
                self.index.write(documents, trigger_id)
