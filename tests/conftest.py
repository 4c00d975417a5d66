from __future__ import annotations

import os
from pathlib import Path

import pytest

from tidemill.session import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_BUCKET_CONF,
    ROWS_PER_TASK_CONF,
    build_session,
    session_settings,
)

pytest.register_assert_rewrite("tests.compare")

# Force small tables through the large-data code paths: disable broadcasts and split hot keys.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_CONF: 0,
    ROWS_PER_TASK_CONF: 20,
    ROWS_PER_BUCKET_CONF: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # Without Hadoop's native library, every checksum file and symlink lookup spawns a subprocess.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            f"-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
        ),
    }
    session = build_session("tidemill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored_tables() -> Path:
    """Return the directory containing the recorded feeds at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield
