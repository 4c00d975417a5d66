"""End-to-end tests of the CLI commands using file sources."""

import json
import uuid

import pytest
from pyspark.sql import SparkSession

from tests.rows import (
    FileStreamSource,
    append_parquet_file,
    make_api_response,
    timestamp_at,
    make_message,
    make_profile,
    make_transaction,
    collect_tuples,
)
from tidemill import cli
from tidemill.session import BYTES_PER_TRIGGER_CONF, session_settings
from tidemill.sources.tables import COMMITS_SCHEMA, HISTORY_APPENDS_SCHEMA, LINES_SCHEMA
from tidemill.streaming.clicks import ClickstreamWordCount
from tidemill.streaming.enrichment import totals_table, transaction_index
from tidemill.streaming.job import StreamJob
from tidemill.streaming.profiles import profile_index_table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def drain(tmp_path):
    return "--folder", tmp_path / "job", "--drain"


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "one.txt").write_text("sql spark sql\n1~2~3~4~5~6~7~lamp\n")
    return input_dir


@pytest.fixture
def history_table(spark, tmp_path):
    append_parquet_file(
        tmp_path / "history",
        [(txnno, 1, 5.0, None, None, None) for txnno in (10, 11)],
        HISTORY_APPENDS_SCHEMA,
    )
    return f"parquet.`{tmp_path / 'history'}`"


@pytest.fixture
def opened(spark, monkeypatch):
    """Capture the format and options of a command's streaming source without connecting to it."""
    captured_options = {}

    class FakeStreamReader:
        def format(self, name):
            return self.options(format=name)

        def options(self, **options):
            captured_options.update(options)
            return self

        def load(self):
            schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
            return spark.createDataFrame([], schema)

    monkeypatch.setattr(SparkSession, "readStream", FakeStreamReader())
    monkeypatch.setattr(StreamJob, "run", lambda *args, **kwargs: None)
    return captured_options


@pytest.fixture
def from_commits(tmp_path, drain):
    append_parquet_file(
        tmp_path / "commits", [("g", "t", 1, 42, timestamp_at(0))], COMMITS_SCHEMA
    )
    return (
        "kafka://a.example:9092,b.example:9092",
        "--topic",
        "t",
        "--commits",
        "g",
        tmp_path / "commits",
        *drain,
    )


def test_socket_source_uses_given_host_and_port(run, drain, opened):
    run("count-bids", "socket://bids.example:7000", *drain)
    assert opened == {"format": "socket", "host": "bids.example", "port": 7000}


@pytest.mark.parametrize(
    ("command", "uncommitted"),
    [("count-clicks", -2), ("ingest-profiles", -1), ("enrich-transactions", -1)],
)
def test_kafka_starts_from_committed_offsets_or_job_default(
    run, opened, from_commits, history_table, command, uncommitted
):
    history_args = (
        ("--history-table", history_table) if command == "enrich-transactions" else ()
    )
    run(command, *from_commits, "--partitions", "t=2", *history_args)
    assert json.loads(opened["startingOffsets"]) == {"t": {"0": uncommitted, "1": 42}}
    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "t",
    }
    assert opened.items() >= expected.items()


@pytest.mark.parametrize(
    ("options", "needed"),
    [((), "--partitions"), (("--since", "2024-01-31"), "--broker-time")],
)
def test_kafka_start_position_without_required_option_raises(
    run, opened, from_commits, options, needed
):
    with pytest.raises(ValueError, match=needed):
        run("ingest-profiles", *from_commits, *options)


def test_count_files_and_count_folder(run, drain, files):
    assert "|sql|2|" in run("count-files", files, "--preview", *drain).replace(" ", "")
    assert "|sql|2|" in run("count-folder", files).replace(" ", "")


@pytest.mark.parametrize(
    ("options", "limit"), [([], 60), (["--drain"], None), (["--time-limit", "0"], None)]
)
def test_count_files_applies_default_time_limit_only_in_live_mode(
    run, tmp_path, files, monkeypatch, options, limit
):
    captured_limits = []
    monkeypatch.setattr(
        StreamJob,
        "run",
        lambda job, stream, drain, time_limit: captured_limits.append(time_limit),
    )
    run("count-files", files, "--folder", tmp_path / "job", *options)
    assert captured_limits == [limit]


def test_count_bids(run, drain, tmp_path, files):
    stdout = run(
        "count-bids",
        f"text:{files}",
        "--text-folder",
        tmp_path / "out",
        "--preview",
        *drain,
    )
    assert "totalitems" in stdout
    assert [file.read_text() for file in tmp_path.glob("out/batch=*/*.txt")] == [
        "(lamp,1)\n"
    ]


def test_count_clicks_from_committed_offsets(spark, run, drain, tmp_path):
    source = FileStreamSource(spark, tmp_path / "log").add(
        make_message(0, "old"),
        make_message(1, "new", 65),
        make_message(0, "other", topic="u"),
    )
    append_parquet_file(
        tmp_path / "commits", [("g", "t", 0, 1, timestamp_at(0))], COMMITS_SCHEMA
    )
    options = (
        "--topic",
        "t",
        "--batch-seconds",
        60,
        "--commits",
        "g",
        tmp_path / "commits",
        "--preview",
    )
    assert "until_offset" in run(
        "count-clicks", source.folder, "--partitions", "t=1", *options, *drain
    )
    assert collect_tuples(
        ClickstreamWordCount(spark, str(tmp_path / "job")).counts.read()
    ) == [(60, "new", 1)]


def test_enrich_transactions_to_jdbc_then_compact(
    spark, run, drain, tmp_path, history_table
):
    source = (
        FileStreamSource(spark, tmp_path / "log")
        .add(make_message(0, make_transaction(1, amount=4)))
        .add(make_message(1, make_transaction(1), 1))
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    index_dir = tmp_path / "index"
    # Dummy credentials for an embedded in-memory database.
    (tmp_path / "login").write_text("# test login\nuser=loader\npassword=made=up\n")
    sink_args = (
        "--totals",
        url,
        "--credentials",
        tmp_path / "login",
        "--index",
        index_dir,
    )
    with session_settings(spark, {BYTES_PER_TRIGGER_CONF: 1}):
        run(
            "enrich-transactions",
            source.folder,
            "--history-table",
            history_table,
            *sink_args,
            "--preview",
            *drain,
        )

    totals_df = spark.read.jdbc(url, "city_totals", properties={"user": "loader"})
    assert sorted(collect_tuples(totals_df)) == [
        (0, "Ashby", 8.0, 0),
        (1, "Ashby", 2.0, 1),
    ]
    assert len(run("compact", "transactions", index_dir).splitlines()) == 2
    assert sorted(
        collect_tuples(
            transaction_index(spark, str(index_dir)).read(), "txnno", "transactamt"
        )
    ) == [(10, 1), (11, 1)]


def test_refreshed_totals(spark, run, drain, tmp_path, history_table):
    source = FileStreamSource(spark, tmp_path / "log").add(
        make_message(0, make_transaction(1, amount=4))
    )
    run(
        "refreshed-totals",
        source.folder,
        "--history-table",
        history_table,
        "--totals",
        tmp_path / "totals",
        *drain,
    )
    assert collect_tuples(totals_table(spark, str(tmp_path / "totals")).read()) == [
        (0, "Ashby", 8.0)
    ]


def test_enrich_transactions_refresh_records_snapshot_and_table_counts(
    spark, run, drain, tmp_path, history_table
):
    source = FileStreamSource(spark, tmp_path / "log").add(
        make_message(0, make_transaction(1, amount=4))
    )
    run(
        "enrich-transactions",
        source.folder,
        "--history-table",
        history_table,
        "--refresh",
        *drain,
    )
    assert collect_tuples(totals_table(spark, f"{tmp_path}/job/totals").read()) == [
        (0, "Ashby", 8.0)
    ]
    counts_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{tmp_path}/job/history_counts"
    )
    assert collect_tuples(counts_df, "snapshot_rows", "table_rows") == [(2, 2)]


def test_ingest_profiles_with_fixed_clock_and_preview(spark, run, drain, tmp_path):
    source = FileStreamSource(spark, tmp_path / "log").add(
        *(
            make_message(n, make_api_response(make_profile(f"user{n}")))
            for n in range(12)
        )
    )
    options = ("--index", tmp_path / "index", "--clock", "2024-02-01", "--preview")
    schema_preview, raw_preview, curated_preview = run(
        "ingest-profiles", source.folder, *options, *drain
    ).split("profiles, trigger 0")
    assert "results[].dob.age" in schema_preview
    assert (raw_preview.count("|Ashby"), curated_preview.count("|Ashby")) == (10, 5)
    index_df = profile_index_table(spark, str(tmp_path / "index")).read()
    assert collect_tuples(index_df, "ageflag", "curts") == [("valid", 6 * 3600)] * 12


@pytest.mark.parametrize(
    ("rows", "value", "column", "expected"),
    [
        ("transactions", make_transaction(4), "custid", 4),
        ("profiles", make_api_response(make_profile("ada")), "age", 33),
    ],
)
def test_sql(spark, run, drain, tmp_path, rows, value, column, expected):
    source = FileStreamSource(spark, tmp_path / "log").add(make_message(0, value, 15))
    run(
        "sql",
        source.folder,
        f"SELECT sum({column}) FROM {rows}",
        "--rows",
        rows,
        "--output",
        tmp_path / "out",
        *drain,
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out"))) == [(10, expected)]


@pytest.mark.parametrize("what", cli.TRACKERS)
def test_track(spark, run, drain, tmp_path, what):
    if what == "high-bids":
        source = FileStreamSource(spark, tmp_path / "feed", LINES_SCHEMA).add(
            (timestamp_at(0), "1~2~3~4~5~6~7~lamp")
        )
    else:
        source = FileStreamSource(spark, tmp_path / "feed").add(
            make_message(0, make_transaction(1), key="1")
        )
    run("track", what, source.folder, *drain)
    job_class, _ = cli.TRACKERS[what]
    assert all(
        sink.has_loads() for sink in job_class(spark, str(tmp_path / "job")).outputs()
    )


def test_plan(spark, run, tmp_path, stored_tables):
    run(
        "plan",
        "partition_skew",
        stored_tables / "sf0.001",
        "--output",
        tmp_path / "out",
    )
    assert "load_ratio" in spark.read.parquet(str(tmp_path / "out")).columns
