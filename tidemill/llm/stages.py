"""Run pipeline stages sequentially with checkpoints, so that an interrupted run can resume.

Each output is written to ``CHECKPOINT_DIR/STAGE/SOURCE-ATTEMPT``, where ``SOURCE`` identifies its input:
either the input files or the previous stage's attempt. A checkpoint is valid once Spark has written its
``_SUCCESS`` marker. Nothing is overwritten or deleted, and rerunning a stage reruns all downstream stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.storage import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    name: str
    path: str
    rows: DataFrame
    reused: bool


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    checkpoint_dir: str,
    source_id: str,
) -> Iterator[StageResult]:
    """Run each stage on the previous stage's checkpoint, and yield its result once it is written.

    ``source_id`` identifies the input version, e.g. a ``files_digest``. Completed checkpoints in ``checkpoint_dir``
    derived from the same ``source_id`` are reused. Changes to a stage's code or parameters are not detected.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        stage_dir = Location(spark, f"{checkpoint_dir}/{name}")
        matching_attempts = (
            attempt
            for attempt in stage_dir.names()
            if attempt.startswith(f"{source_id}-")
        )
        completed_attempt = min(
            (
                attempt
                for attempt in matching_attempts
                if stage_dir.holds(f"{attempt}/_SUCCESS")
            ),
            default=None,
        )
        attempt = completed_attempt or f"{source_id}-{uuid.uuid4().hex}"
        path = f"{checkpoint_dir}/{name}/{attempt}"
        if not completed_attempt:
            writer = stage(spark, docs, data_dir).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(path)
        docs, source_id = spark.read.parquet(path), attempt.rpartition("-")[2]
        yield StageResult(name, path, docs, reused=completed_attempt is not None)


def files_digest(*tables: DataFrame) -> str:
    """Hash the path, size and modification time of each file backing the tables' rows. No data columns are read."""
    metadata_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    file_hashes = reduce(
        DataFrame.union, (table.select(metadata_hash) for table in tables)
    ).distinct()
    return file_hashes.agg(F.hex(F.zeroifnull(F.bit_xor("file")))).first()[0]
