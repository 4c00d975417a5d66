"""Streaming job tests, trigger by trigger: split batches, restarts, crash recovery and side outputs."""

import os
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import connect
from tests.rows import (
    FileStreamSource,
    make_api_response,
    timestamp_at,
    row_multiset,
    make_df,
    make_message,
    make_profile,
    make_transaction,
    collect_tuples,
)
from tidemill.operators.history import GrowingHistory, HistorySnapshot, customer_weights
from tidemill.plans.auctions import auction_live_socket
from tidemill.plans.auctions_sql import ITEM_COUNTS_BY_BATCH, ITEM_SUMMARY
from tidemill.sources.live import processing_time_lines
from tidemill.sources.replay import Replay
from tidemill.sources.tables import (
    COMMITS_SCHEMA,
    HISTORY_APPENDS_SCHEMA,
    LINES_SCHEMA,
    MESSAGES_SCHEMA,
)
from tidemill.sources.text_files import stream_text_folder
from tidemill.streaming.auctions import AuctionActivity, HighBids
from tidemill.streaming.batch_sql import BatchSql
from tidemill.streaming.clicks import ClickSessions, ClickstreamWordCount, RunningCounts
from tidemill.streaming.drills import FaultInjectingSink, crash_and_recover
from tidemill.streaming.enrichment import RefreshedCityTotals, TransactionEnrichment
from tidemill.streaming.profiles import ProfileIngestion, profile_index_table
from tidemill.streaming.resume import ResumedFromCommits
from tidemill.streaming.stream_joins import LastClickAttribution, LateHistoryMatch
from tidemill.streaming.transactions import EventTimeTotals
from tidemill.streaming.word_counts import FileWordCount, NewFileWordCount

HISTORY_SCHEMA = "txnno bigint, custno bigint, amount double"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "log")


@pytest.fixture
def lines(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "lines", LINES_SCHEMA)


@pytest.fixture(scope="module")
def history(spark):
    return HistorySnapshot(
        make_df(
            spark,
            [(10, 1, 5.0), (11, 1, 7.0), (12, 2, 9.0), (None, 3, 1.0)],
            HISTORY_SCHEMA,
        )
    )


def make_bid(second, item="lamp", amount="1", bidder="ada"):
    return timestamp_at(second), f"a1~{amount}~0~{bidder}~0~0~0~{item}~7"


def run_with_injected_failure(job, sink_name, stream, *, after_write):
    setattr(
        job,
        sink_name,
        FaultInjectingSink(getattr(job, sink_name), after_write=after_write),
    )
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.drain(stream)


def test_word_counts_are_per_batch_and_preview_shows_fifty_rows(
    spark, folder, lines, capsys
):
    lines.add((timestamp_at(0), "sql sql")).add(
        (timestamp_at(10), "sql " + " ".join(f"name{n}" for n in range(60)))
    )
    job = FileWordCount(spark, folder, preview=True)
    job.drain(lines.stream())
    assert sorted(collect_tuples(job.counts.read().filter("coursename = 'sql'"))) == [
        (0, "sql", 2),
        (10, "sql", 1),
    ]
    assert capsys.readouterr().out.count("|name") == 50


def test_restart_keeps_original_cutoff_and_counts_each_new_file_once(
    spark, folder, tmp_path
):
    def write_file(name, second):
        file = tmp_path / "files" / name
        file.parent.mkdir(exist_ok=True)
        file.write_text(name)
        os.utime(file, (timestamp_at(second).timestamp(),) * 2)

    files_by_start_time = {
        100: [("old", 99), ("new", 100)],
        300: [("downtime", 200), ("backdated", 50)],
    }
    for start, files in files_by_start_time.items():
        for file in files:
            write_file(*file)
        job = NewFileWordCount(spark, folder, started_at=timestamp_at(start))
        job.drain(stream_text_folder(spark, str(tmp_path / "files")))
    assert sorted(collect_tuples(job.counts.read(), "run_no", "coursename", "n")) == [
        (1, "new", 1),
        (2, "downtime", 1),
    ]


def test_live_run_uses_processing_time_and_stops_at_time_limit(spark, folder, lines):
    lines.add(make_bid(0), make_bid(5000))
    job = AuctionActivity(spark, folder, batch_seconds=1)
    query = job.run(processing_time_lines(lines.stream(), "line_text"), time_limit=5)
    assert not query.isActive
    (row,) = job.report().collect()
    assert row[1:] == ("lamp", 2, 2)
    assert row.batch_start.timestamp() == pytest.approx(time.time(), abs=60)


def test_lines_are_batched_by_processing_time(spark, folder, lines):
    job = AuctionActivity(spark, folder, batch_seconds=1)
    query = job.start(processing_time_lines(lines.stream(), "line_text"))
    try:
        for bids in ([make_bid(0), make_bid(0)], [make_bid(0)]):
            lines.add(*bids)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row[1:] for row in sorted(collect_tuples(job.report()))] == [
        ("lamp", 2, 2),
        ("lamp", 1, 1),
    ]


def test_restart_mid_backlog_counts_each_message_exactly_once(spark, folder, log):
    for offset in range(6):
        log.add(make_message(offset, "word"))
    assert (
        not ClickstreamWordCount(spark, folder)
        .run(log.stream(), drain=True, time_limit=0.5)
        .isActive
    )
    job = ClickstreamWordCount(spark, folder)
    job.drain(log.stream())
    assert collect_tuples(job.counts.read()) == [(0, "word", 6)]


def test_live_auction_replay_preserves_batch_counts_shifted_to_current_time(
    spark, stored_tables
):
    data_dir = str(stored_tables / "sf0.001")
    started_at = time.time()
    rows = auction_live_socket(spark, data_dir).collect()
    expected_counts = (
        connect(data_dir).sql(f"SELECT item, bids FROM ({ITEM_SUMMARY})").fetchall()
    )
    assert Counter(row.item for row in rows for _ in range(row.n)) == dict(
        expected_counts
    )
    first_batch_start = min(row.batch_start.timestamp() for row in rows)
    assert first_batch_start % 10 == 0
    assert started_at - 10 < first_batch_start <= time.time()

    offset_sql = "epoch(batch_start) - min(epoch(batch_start)) OVER ()"
    expected_batches = (
        connect(data_dir)
        .sql(f"SELECT {offset_sql}, item, n, totalitems FROM ({ITEM_COUNTS_BY_BATCH})")
        .fetchall()
    )
    actual_batches = [
        (
            row.batch_start.timestamp() - first_batch_start,
            row.item,
            row.n,
            row.totalitems,
        )
        for row in rows
    ]
    assert (
        Counter(actual_batches) == Counter(expected_batches)
        and len({row.batch_start for row in rows}) > 300
    )


def test_batch_split_across_triggers_writes_one_line_per_item(spark, folder, lines):
    lines.add(make_bid(0), make_bid(1, "vase"), make_bid(10)).add(
        (timestamp_at(2), "too~short")
    ).add(make_bid(9), make_bid(20))
    job = AuctionActivity(spark, folder)
    job.drain(lines.stream())
    assert sorted(collect_tuples(job.text.read())) == [
        (0, "(lamp,2)"),
        (0, "(vase,1)"),
        (10, "(lamp,1)"),
        (20, "(lamp,1)"),
    ]
    assert sorted(collect_tuples(job.totals.read())) == [(0, 3), (10, 1), (20, 1)]


def test_high_bids_recovers_state_after_crash(spark, folder, lines):
    HighBids(spark, folder).drain(
        lines.add(make_bid(5, amount="9", bidder="first")).stream()
    )
    lines.add(make_bid(6, amount="8"), make_bid(4, amount="9.0", bidder="earlier"))
    run_with_injected_failure(
        HighBids(spark, folder), "leaders", lines.stream(), after_write=True
    )
    job = HighBids(spark, folder)
    job.drain(lines.stream())
    assert collect_tuples(job.leaders.read()) == [("a1", "lamp", "earlier", 9.0, 4, 3)]


def test_clickstream_job_stores_raw_messages_and_offset_ranges(spark, folder, log):
    log.add(make_message(5, "a b"), make_message(7, None)).add(
        make_message(8, "a", 9), make_message(0, "a", 10, partition=1)
    )
    job = ClickstreamWordCount(spark, folder)
    job.drain(log.stream())
    assert row_multiset(job.messages.read(), "msg_value") == {
        ("a b",): 1,
        (None,): 1,
        ("a",): 2,
    }
    assert sorted(collect_tuples(job.offsets.read())) == [
        (0, "t", 0, 5, 9, 3),
        (10, "t", 1, 0, 1, 1),
    ]


def test_resuming_from_committed_offsets_does_not_reprocess_messages(
    spark, tmp_path, log
):
    log.add(make_message(9, "new"), make_message(1, "skipped", 5, partition=1)).add(
        make_message(3, "read"), make_message(4, "new")
    )
    commits = make_df(
        spark,
        [("g", "t", 0, 4, timestamp_at(10**9)), ("other", "t", 1, 0, timestamp_at(0))],
        COMMITS_SCHEMA,
    )
    for run, expected in enumerate([[("new", 2)], []]):
        job = ClickstreamWordCount(spark, str(tmp_path / f"run{run}"))
        resumed = ResumedFromCommits(
            job, "g", commits, since=None if run else timestamp_at(6)
        )
        resumed.drain(log.stream())
        assert collect_tuples(job.counts.read(), "token", "n") == expected
        commits = commits.union(resumed.commits.read())


def test_offsets_are_not_committed_before_outputs_are_written(spark, folder, log):
    job = ClickstreamWordCount(spark, folder)
    job.counts = FaultInjectingSink(job.counts, after_write=False)
    resumed = ResumedFromCommits(job, "g", make_df(spark, [], COMMITS_SCHEMA))
    with pytest.raises(StreamingQueryException, match="planned crash"):
        resumed.drain(log.add(make_message(0, "a")).stream())
    assert not resumed.commits.has_loads()


def test_running_totals_recover_after_crash_and_include_late_messages(
    spark, folder, log
):
    RunningCounts(spark, folder).drain(log.add(make_message(0, "a a", 20)).stream())
    run_with_injected_failure(
        RunningCounts(spark, folder),
        "totals",
        log.add(make_message(1, "a", 0)).stream(),
        after_write=True,
    )
    job = RunningCounts(spark, folder)
    job.drain(log.stream())
    assert collect_tuples(job.totals.read()) == [("a", 3)]
    assert sorted(collect_tuples(job.by_batch())) == [(0, "a", 1, 1), (20, "a", 2, 3)]


def test_late_click_merges_two_sessions(spark, folder, log):
    job = ClickSessions(spark, folder)
    job.drain(
        log.add(
            make_message(0, "a", 0, key="v"), make_message(1, "a", 3600, key="v")
        ).stream()
    )
    assert job.sessions().count() == 2
    job.drain(log.add(make_message(2, None, 1800, key="v")).stream())
    assert collect_tuples(job.sessions()) == [("v", 0, 3600, 3)]


@pytest.mark.parametrize(("count_once", "total"), [(False, 202.0), (True, 101.0)])
def test_enrichment_writes_totals_index_and_rejects(
    spark, folder, log, history, count_once, total
):
    payloads = [
        make_transaction(1, amount=100),
        make_transaction(1),
        make_transaction(2, None, None),
    ]
    payloads += [make_transaction(3, "Bray"), make_transaction(9)]
    job = TransactionEnrichment(spark, folder, history, count_once=count_once)
    job.drain(
        log.add(
            *(make_message(offset, value) for offset, value in enumerate(payloads))
        ).stream()
    )
    assert dict(collect_tuples(job.totals.read(), "city", "transactsum")) == {
        "Ashby": total,
        None: None,
        "Bray": 1.0,
    }
    assert sorted(collect_tuples(job.index.read(), "txnno", "transactamt")) == [
        (10, 1.0),
        (11, 1.0),
        (12, None),
    ]
    assert collect_tuples(job.rejects.read(), "custid", "amount", "reason") == [
        (3, 1.0, "no_txnno")
    ]


@pytest.mark.parametrize(
    ("output", "after_write"), [("totals", False), ("index", False), ("rejects", True)]
)
def test_enrichment_recovers_from_failure_in_any_sink(
    spark, folder, log, history, output, after_write
):
    log.add(make_message(0, make_transaction(1, amount=3)))
    run_with_injected_failure(
        TransactionEnrichment(spark, folder, history),
        output,
        log.stream(),
        after_write=after_write,
    )
    job = TransactionEnrichment(spark, folder, history)
    assert (job.totals.has_loads(), job.index.has_loads()) == (
        output != "totals",
        output == "rejects",
    )
    job.drain(log.stream())
    assert collect_tuples(job.totals.read()) == [(0, "Ashby", 6.0)]
    assert sorted(collect_tuples(job.index.read(), "txnno")) == [(10,), (11,)]


def test_trigger_without_valid_records_writes_only_offsets(
    spark, tmp_path, log, history
):
    # Synthetic, deliberately malformed payloads.
    log.add(make_message(0, '{"custid": 1'), make_message(1, None))
    for job in (
        TransactionEnrichment(spark, f"{tmp_path}/a", history),
        ProfileIngestion(spark, f"{tmp_path}/b"),
    ):
        job.drain(log.stream())
        assert [sink for sink in job.outputs() if sink.has_loads()] == [job.offsets]


def test_appended_history_is_visible_to_refreshed_job_but_not_snapshot(
    spark, tmp_path, log
):
    schema = f"{HISTORY_SCHEMA}, loaded_at timestamp"
    make_df(spark, [(10, 1, 5.0, None)], schema).write.option(
        "path", f"{tmp_path}/table"
    ).saveAsTable("growing")
    snapshot_job = TransactionEnrichment(
        spark, f"{tmp_path}/frozen", HistorySnapshot.of_table(spark, "growing")
    )
    weights = GrowingHistory(spark, "growing", 1, weights_only=True)
    refreshed_job = RefreshedCityTotals(spark, f"{tmp_path}/refreshed", weights)
    query = refreshed_job.start(
        log.add(make_message(0, make_transaction(1), 0)).stream()
    )
    try:
        query.processAllAvailable()
        make_df(spark, [(11, 1, 5.0, timestamp_at(5.5))], schema).write.mode(
            "append"
        ).parquet(f"{tmp_path}/table")
        log.add(
            make_message(1, make_transaction(1), 5.9),
            make_message(2, make_transaction(1), 6),
        )
        query.processAllAvailable()
    finally:
        query.stop()
        spark.sql("DROP TABLE growing")
    snapshot_job.drain(log.stream())
    assert sorted(
        collect_tuples(refreshed_job.totals.read(), "batch_start", "transactsum")
    ) == [(0, 1.0), (5, 1.0), (6, 2.0)]
    assert sorted(
        collect_tuples(snapshot_job.totals.read(), "batch_start", "transactsum")
    ) == [(0, 1.0), (5, 1.0), (6, 1.0)]


def test_replaying_profile_trigger_is_idempotent(spark, folder, log):
    log.add(
        make_message(
            0, make_api_response(make_profile("ada", 30), make_profile("ada", 31))
        )
    )
    run_with_injected_failure(
        ProfileIngestion(spark, folder), "index", log.stream(), after_write=True
    )
    job = ProfileIngestion(spark, folder)
    before = job.index.read().collect()
    job.drain(log.stream())
    assert job.index.read().collect() == before
    assert [(row.age, row.version) for row in before] == [(31, 2)]
    assert len(job.index.superseded()) == 1


def test_crash_and_recover_injects_failure_and_completes_job(spark, folder):
    messages_df = make_df(
        spark,
        [
            make_message(n, make_api_response(make_profile("ada", 30 + n)), 10 * n)
            for n in range(3)
        ],
        MESSAGES_SCHEMA,
    )
    index = profile_index_table(spark, f"{folder}/index")
    with Replay.in_halves(messages_df) as replay:
        assert crash_and_recover(
            lambda sink: ProfileIngestion(spark, folder, index=sink),
            index,
            replay,
            after_write=True,
        )
    assert collect_tuples(index.read(), "age", "version") == [(32, 3)]


def test_job_without_checkpoint_rejects_non_empty_sink(spark, tmp_path, log):
    index = profile_index_table(spark, f"{tmp_path}/index")
    log.add(make_message(0, make_api_response(make_profile("ada"))))
    ProfileIngestion(spark, f"{tmp_path}/first", index=index).drain(log.stream())
    with pytest.raises(ValueError, match="already holds loads"):
        ProfileIngestion(spark, f"{tmp_path}/second", index=index).drain(log.stream())


def test_late_transactions_go_to_side_output(spark, folder, log):
    transaction = make_transaction(1, updts="2024-01-31 18:00:00.0")
    job = EventTimeTotals(spark, folder)
    job.drain(
        log.add(
            make_message(0, transaction, 600),
            make_message(1, transaction, 600.001),
            make_message(2, make_transaction(1)),
        ).stream()
    )
    assert collect_tuples(job.totals.read()) == [(0, "Ashby", 1, 1.0, 1, 1.0)]
    assert collect_tuples(job.late.read(), "msg_offset") == [(1,)]


def test_batch_sql_recomputes_full_batches_and_removes_stale_results(
    spark, folder, lines, monkeypatch
):
    monkeypatch.setattr("tidemill.streaming.batch_sql._BATCHES_AT_ONCE", 2)
    statement = "WITH n AS (SELECT count(*) AS n FROM batch) SELECT n, '{x}' AS `a.b` FROM n WHERE n < 2 -- few\n;"
    lines.add((timestamp_at(0), "a"), (timestamp_at(10), "b")).add(
        (timestamp_at(9), "c"), (timestamp_at(20), "d"), (timestamp_at(30), "e")
    )
    job = BatchSql(spark, folder, lines.stream().schema, statement, "batch", 10)
    job.drain(lines.stream())
    assert sorted(collect_tuples(job.report())) == [
        (10, 1, "{x}"),
        (20, 1, "{x}"),
        (30, 1, "{x}"),
    ]
    assert not spark.catalog.tableExists("batch")


@pytest.mark.parametrize(
    ("statement", "in_one_query"),
    [
        (
            "SELECT max(n) AS most FROM (SELECT count(*) AS n FROM batch GROUP BY line_text)",
            True,
        ),
        ("SELECT count(*) AS n FROM batch WHERE line_text = 'b'", True),
        ("SELECT DISTINCT line_text FROM batch ORDER BY line_text DESC LIMIT 1", True),
        (
            "SELECT line_text, rank() OVER (ORDER BY arrived_at) AS place FROM batch",
            True,
        ),
        ("SELECT count(*) AS n FROM batch a JOIN batch b USING (line_text)", True),
        (
            "SELECT count(*) AS n FROM batch WHERE line_text = 'b' UNION ALL SELECT 7",
            None,
        ),
        (
            "SELECT line_text FROM batch WHERE arrived_at = (SELECT max(arrived_at) FROM batch)",
            None,
        ),
        (
            "SELECT count(*) AS n FROM (SELECT max(line_text) FROM batch WHERE line_text = 'b')",
            None,
        ),
        (
            "SELECT line_text, count(*) AS n FROM batch GROUP BY ROLLUP (line_text)",
            False,
        ),
    ],
)
def test_batch_sql_on_backlog_matches_per_batch_results(
    spark, folder, monkeypatch, statement, in_one_query
):
    batches = {0: "aab", 10: "c", 20: "bcbb"}
    rows_by_batch = {
        start: [(timestamp_at(start + n), text) for n, text in enumerate(texts)]
        for start, texts in batches.items()
    }
    backlog = make_df(spark, sum(rows_by_batch.values(), []), LINES_SCHEMA)
    job = BatchSql(spark, folder, backlog.schema, statement, "batch", 10)
    if in_one_query:
        monkeypatch.delattr(BatchSql, "_run_on_each")
    job.process(backlog, 0)

    def run_single_batch(start):
        return collect_tuples(
            spark.sql(
                statement.replace(" batch", " {batch}"),
                batch=make_df(spark, rows_by_batch[start], LINES_SCHEMA),
            )
        )

    assert row_multiset(job.report()) == Counter(
        (start, *row) for start in batches for row in run_single_batch(start)
    )


def test_late_click_updates_attribution_only_if_latest_in_window(
    spark, folder, tmp_path, log
):
    clicks = FileStreamSource(spark, tmp_path / "clicks")
    job = LastClickAttribution(spark, folder)
    log.add(make_message(0, make_transaction(1), 2000))
    steps = [
        ("too early", 199.9, None),
        ("at the limit", 200, "at the limit"),
        ("same time", 2000, "same time"),
    ]
    for offset, (text, second, expected_click) in enumerate(
        [*steps, ("older", 300, "same time")]
    ):
        job.drain(
            job.combine(
                log.stream(),
                clicks.add(make_message(offset, text, second, key="1")).stream(),
            )
        )
        assert collect_tuples(job.report(), "click_text") == [(expected_click,)]


def test_pending_transactions_are_emitted_once_when_history_arrives(
    spark, folder, tmp_path, log
):
    history_appends = FileStreamSource(
        spark, tmp_path / "loads", HISTORY_APPENDS_SCHEMA
    )
    customers = customer_weights(make_df(spark, [(10, 1, 5.0)], HISTORY_SCHEMA))

    def run_job():
        job = LateHistoryMatch(spark, folder, customers)
        job.drain(job.combine(log.stream(), history_appends.stream()))
        return (
            sorted(collect_tuples(job.report(), "msg_offset", "status", "matched_at")),
            job.released.read().count(),
        )

    log.add(
        make_message(0, make_transaction(8), 10),
        make_message(1, make_transaction(9), 10),
        make_message(2, make_transaction(1)),
    )
    assert run_job() == ([(0, "waiting", None), (1, "waiting", None)], 0)
    history_appends.add(*[(None, 8, None, None, None, timestamp_at(50))] * 2)
    assert run_job() == ([(0, "released", 50), (1, "waiting", None)], 1)
    history_appends.add((None, 8, None, None, None, timestamp_at(40)))
    log.add(make_message(3, make_transaction(8), 40))
    assert run_job() == (
        [(0, "released", 40), (1, "waiting", None), (3, "on_arrival", 40)],
        2,
    )
    pending_table = LateHistoryMatch(spark, folder, customers).held
    pending_table.compact()
    assert collect_tuples(
        spark.read.parquet(*pending_table.read().inputFiles()), "msg_offset"
    ) == [(1,)]
