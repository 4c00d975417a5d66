"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.tidemill.join.broadcastBytes"
ROWS_PER_TASK_CONF = "spark.tidemill.join.rowsPerTask"
ROWS_PER_BUCKET_CONF = "spark.tidemill.lookup.rowsPerBucket"
RETENTION_SECONDS_CONF = "spark.tidemill.table.retentionSeconds"
BYTES_PER_TRIGGER_CONF = "spark.tidemill.stream.bytesPerTrigger"

MIB = 1024 * 1024

# Maximum number of keys to look up with an IN-list filter.
MAX_IN_LIST_KEYS = 1000

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # RocksDB stores keyed state on disk, so state size is not limited by executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Above this threshold, Parquet page skipping uses only the IN list's min and max keys.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_LIST_KEYS),
    # A trigger can generate more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down each trigger's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tidemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session tuned for long-running jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * MIB)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the skew threshold: the number of rows a join key may produce before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def rows_per_bucket(spark: SparkSession) -> int:
    """Return the target number of rows per bucket directory in a lookup table."""
    return int(spark.conf.get(ROWS_PER_BUCKET_CONF, "4000000"))


def retention_seconds(spark: SparkSession) -> float:
    """Return how long a replaced directory is retained for queries that may still be reading it."""
    return float(spark.conf.get(RETENTION_SECONDS_CONF, "600"))


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return the shared file stream options: 128 MiB per task per trigger by default, and files of any age."""
    return {
        "maxBytesPerTrigger": spark.conf.get(
            BYTES_PER_TRIGGER_CONF, str(target_parallelism(spark) * 128 * MIB)
        ),
        # By default, Spark silently ignores files more than a week older than the newest one.
        "maxFileAge": "365000d",
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, waiting for all of them to finish before raising a failure."""
    # Each thread inherits its own copy of the caller's job group, so stopping a stream also cancels these actions.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [pool.submit(target) for target in targets]:
            future.result()
