"""Temporary storage that survives executor loss, and Hadoop file system utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tidemill.session import session_settings

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_CACHE_SETTINGS = {
    # Compression costs more than it saves for such a short-lived cache.
    "spark.sql.inMemoryColumnarStorage.compressed": False,
    # Without this, a small cached result keeps all its shuffle partitions and writes one file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If it is unset, a local session falls back to a temporary directory. On a cluster this raises
    ``ValueError``, because a temporary directory would exist on only one machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or f"file://{_local_temp_dir().name}")
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tidemill-", ignore_cleanup_errors=True)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class WorkFolder:
    """A temporary directory under the shared directory. The caller must close it to delete it."""

    def __init__(self, spark: SparkSession, prefix: str):
        parent, _, self._name = new_work_folder(spark, prefix).rpartition("/")
        self._parent = Location(spark, parent)
        self._parent.make_folder(self._name)
        self.path = f"{parent}/{self._name}"

    def store(self, rows: DataFrame) -> DataFrame:
        return _write_and_reload(rows, f"{self.path}/{uuid.uuid4().hex}")

    def close(self) -> None:
        self._parent.remove(self._name)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    with closing(WorkFolder(spark, "scratch")) as folder:
        yield folder.path


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that all subsequent reads see the same data."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Prefer this to ``cut_lineage`` for repeated or partial scans."""
    return _write_and_reload(rows, new_work_folder(rows.sparkSession, prefix))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize_as_parquet`` whose tables are deleted on exit."""
    with closing(WorkFolder(spark, "scratch")) as folder:
        yield folder.store


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one string: a Py4J call per entry is slow with thousands of entries.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return (
            f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:]
            if listing
            else []
        )

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def remove(self, name: str) -> None:
        """Recursively delete a child path. Use only on paths that the caller created in this run."""
        self._files.delete(self._child(name), True)

    def write(self, content: bytes) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(
                f"could not move {name} to {new_name} in {self._path.toString()}"
            )

    def _child(self, name: str):
        return self._new_path(self._path, name)
