import json
import os
import time
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    FileStreamSource,
    make_arrow_table,
    timestamp_at,
    make_df,
    make_message,
    collect_tuples,
)
from tidemill.session import session_settings
from tidemill.sources import live
from tidemill.sources.replay import Replay
from tidemill.sources.tables import LINES_SCHEMA, MESSAGES_SCHEMA
from tidemill.sources.text_files import read_text_folder, write_text_folder
from tidemill.storage import (
    CHECKPOINT_DIR_CONF,
    Location,
    new_work_folder,
    shared_folder,
)

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
TIMESTAMP_MICROS = int(timestamp_at(3).timestamp()) * 1_000_000


def collect_stream(stream, work_dir):
    rows = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(collect_tuples(batch_df))
    ).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", str(work_dir / "checkpoint")
    ).start().awaitTermination()
    return rows


def test_kafka_options():
    assert live.kafka_options(
        "a:9092,b:9092", ["x", "y"], "latest", {"maxOffsetsPerTrigger": "9"}
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "x,y",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }
    with pytest.raises(ValueError, match="topic"):
        live.kafka_options("a:9092", [])


def test_kafka_starts_at_committed_offsets_and_defaults_to_earliest():
    starting_offsets = live.kafka_start_offsets(
        {("t", 1): 2**40, ("gone", 0): 5}, {"t": 2}
    )
    assert json.loads(starting_offsets) == {"t": {"0": -2, "1": 2**40}}


def test_kafka_records_are_parsed_into_messages(spark):
    rows = [
        (b"k", "caf\u00e9".encode(), "t", 2, 2**40, timestamp_at(5)),
        (None, None, "t", 0, 0, timestamp_at(6)),
    ]
    records_df = make_df(spark, rows, KAFKA_SCHEMA)
    broker_time_df = live.parse_kafka_records(records_df, broker_time=True)
    assert broker_time_df.dtypes == make_df(spark, [], MESSAGES_SCHEMA).dtypes
    assert collect_tuples(broker_time_df) == [
        ("t", 2, 2**40, 5, "k", "caf\u00e9"),
        ("t", 0, 0, 6, None, None),
    ]
    assert live.parse_kafka_records(
        records_df
    ).first().arrived_at.timestamp() == pytest.approx(time.time(), abs=60)


def test_socket_source_is_streaming_with_lines_schema(spark):
    lines_df = live.open_lines(spark, "socket://bids.example:7000")
    assert lines_df.isStreaming
    assert lines_df.dtypes == make_df(spark, [], LINES_SCHEMA).dtypes


@pytest.mark.parametrize(
    ("open_source", "address"),
    [(live.open_lines, "socket://x"), (live.open_messages, "text:x")],
)
def test_invalid_source_addresses_are_rejected(spark, open_source, address):
    with pytest.raises(ValueError, match=address):
        open_source(spark, address)


def test_stored_message_log_is_filtered_by_topic(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "log").add(
        make_message(0, "in", topic="a"), make_message(1, "out", topic="b")
    )
    assert [
        row[-1]
        for row in collect_stream(
            live.open_messages(spark, str(source.folder), ["a"]), tmp_path
        )
    ] == ["in"]


@pytest.mark.parametrize(
    ("kind", "first"),
    [("text", (7, f"{TIMESTAMP_MICROS}\ta\tb")), ("stamped", (3, "a\tb"))],
)
def test_arrival_time_is_file_mtime_unless_line_is_timestamped(
    spark, tmp_path, kind, first
):
    file = tmp_path / "files" / "one.txt"
    file.parent.mkdir()
    file.write_text(f"{TIMESTAMP_MICROS}\ta\tb\nno\tstamp\n12\n")
    os.utime(file, (timestamp_at(7).timestamp(),) * 2)
    assert collect_stream(
        live.open_lines(spark, f"{kind}:{file.parent}"), tmp_path
    ) == [first, (7, "no\tstamp"), (7, "12")]


@pytest.mark.parametrize("kind", ["text:", ""], ids=["text", "parquet"])
def test_file_source_reads_files_a_month_older_than_the_latest(spark, tmp_path, kind):
    input_dir, rows = tmp_path / "files", []
    input_dir.mkdir()
    for name, age_days in [("fresh", 0), ("old", 30)]:
        if kind:
            (input_dir / name).write_text(name)
        else:
            pq.write_table(
                make_arrow_table([(timestamp_at(0), name)], LINES_SCHEMA),
                input_dir / name,
            )
        os.utime(input_dir / name, (time.time() - age_days * 86_400,) * 2)
        rows += collect_stream(live.open_lines(spark, f"{kind}{input_dir}"), tmp_path)
    assert [text for _, text in rows] == ["fresh", "old"]


def test_text_file_round_trip_preserves_lines(spark, tmp_path):
    texts = ["\ufeffmarked", "\ufeffmarked", "", "  ", "a\u2028b\x85", "\x00"]
    write_text_folder(
        make_df(
            spark, [(timestamp_at(0), text) for text in texts], LINES_SCHEMA
        ).coalesce(1),
        str(tmp_path / "files"),
    )
    assert [
        text
        for (text,) in collect_tuples(
            read_text_folder(spark, str(tmp_path / "files")), "line_text"
        )
    ] == texts


def test_replay_delivers_each_row_once_in_its_interval(spark):
    lines_df = make_df(
        spark,
        [(timestamp_at(second), "x") for second in (25, 0, 9.9, 20)],
        LINES_SCHEMA,
    )
    snapshots = []
    with Replay(lines_df, [timestamp_at(10), timestamp_at(20)]) as replay:
        while replay.deliver():
            snapshots.append(
                sorted(second for second, _ in collect_tuples(replay.delivered()))
            )
    assert snapshots == [[0, 9.9], [0, 9.9], [0, 9.9, 20, 25]]
    assert not Location(spark, replay.inbox).exists()


def test_work_folders_are_created_under_configured_checkpoint_dir(spark, tmp_path):
    shared_folder(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {CHECKPOINT_DIR_CONF: tmp_path}):
            assert new_work_folder(spark, "job").startswith(f"{tmp_path}/job-")


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert os.path.isdir(
        shared_folder(SimpleNamespace(sparkContext=context, conf={})).removeprefix(
            "file://"
        )
    )
