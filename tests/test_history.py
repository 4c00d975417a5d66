"""Tests for per-batch history lookups, history refreshes and writes to external sinks."""

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.rows import (
    FileStreamSource,
    make_api_response,
    timestamp_at,
    make_df,
    make_message,
    messages,
    make_profile,
    make_transaction,
    collect_tuples,
)
from tidemill.operators.history import GrowingHistory, HistorySnapshot
from tidemill.operators.keyed import KeyedTable, LookupKeys
from tidemill.operators.sieves import BLOOM_FILTER_BITS_CONF, bloom_prefilter
from tidemill.session import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_BUCKET_CONF,
    session_settings,
)
from tidemill.sinks.base import Sink
from tidemill.sinks.history_ledger import HistoryLedger
from tidemill.sinks.repairs import RepairableOutputs
from tidemill.sources import tables
from tidemill.streaming.drills import FaultInjectingSink
from tidemill.streaming.enrichment import RefreshedEnrichment, TransactionEnrichment
from tidemill.streaming.profiles import ProfileIngestion

HISTORY_SCHEMA = "txnno bigint, custno bigint, amount double"
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_CONF: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    ROWS_PER_BUCKET_CONF: 2000,
}


class FakeUpsertSink(Sink):
    """In-memory stand-in for a database or search index that upserts rows keyed on the first column."""

    def __init__(self, *columns):
        self.columns, self.rows = columns, []

    def write(self, df, load):
        updates = collect_tuples(df, *self.columns)
        self.rows = sorted(
            [
                row
                for row in self.rows
                if row[0] not in {update[0] for update in updates}
            ]
            + updates
        )


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "log")


@pytest.fixture
def calls(monkeypatch):
    def spy_on(target, name):
        call_args, original = [], getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: call_args.append(args) or original(*args)
        )
        return call_args

    return spy_on


def test_micro_batch_runs_one_lookup_and_few_jobs_without_broadcast(
    spark, tmp_path, log, calls
):
    history_df = spark.range(20_000).selectExpr(
        "id AS txnno", "id % 5000 AS custno", "1D AS amount"
    )
    log.add(*(make_message(n, make_transaction(7 * n)) for n in range(100)))
    with session_settings(spark, NO_BROADCAST_CONF):
        job = TransactionEnrichment(
            spark, f"{tmp_path}/job", HistorySnapshot(history_df)
        )
        # Warm up: the first lookup also materializes the snapshot's storage layout.
        job.history.matching(spark.range(1).toDF("custid"))
        lookup_calls = calls(KeyedTable, "rows_for")
        query = job.drain(log.stream())
    assert len(lookup_calls) == 1
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))
        <= 15
    )
    assert (
        collect_tuples(job.totals.read()) == [(0, "Ashby", 400.0)]
        and job.index.read().count() == 400
    )


def test_lookup_prunes_partitions_and_close_deletes_all_files(spark, capsys):
    with session_settings(spark, NO_BROADCAST_CONF):
        table = KeyedTable(
            spark.range(-5, 10_000).withColumn("value", -F.col("id")), "id"
        )
        matched_df = table.rows_for(
            LookupKeys(make_df(spark, [(7,), (7,), (-3,), (None,)], "id int"), "id")
        )
        assert sorted(collect_tuples(matched_df)) == [(-3, 3), (7, -7)]
        assert table.join(spark.range(9_000, 12_000)).count() == 1000
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*bucket", plan) and "In(id, [-3,7])" in plan
    files = [
        Path(file.removeprefix("file://"))
        for file in matched_df.inputFiles() + table.whole.rows.inputFiles()
    ]
    assert all(file.exists() for file in files)
    table.close()
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize(("bits", "most"), [(26, 110), (7, 8000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, bits, most):
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 100)
    with session_settings(spark, {BLOOM_FILTER_BITS_CONF: bits}):
        candidates, filtered_out = (
            set(collect_tuples(bloom_prefilter(df, keys_df, how)))
            for how in ("left_semi", "left_anti")
        )
    assert set(collect_tuples(keys_df)) <= candidates and len(candidates) <= most
    assert filtered_out == set(collect_tuples(df)) - candidates


def test_external_sinks_converge_regardless_of_batching_or_replay(spark, tmp_path, log):
    history = HistorySnapshot(make_df(spark, [(10, 1, 5.0)], HISTORY_SCHEMA))
    totals = FakeUpsertSink("batch_start", "city", "transactsum")
    index = FakeUpsertSink("txnno", "transactamt")

    def run_job(index_sink):
        TransactionEnrichment(
            spark, f"{tmp_path}/job", history, totals=totals, index=index_sink
        ).drain(log.stream())

    log.add(
        make_message(5, make_transaction(1, amount=9)),
        make_message(4, make_transaction(1, "Bray")),
    )
    run_job(index)
    log.add(make_message(1, make_transaction(1, amount=2)))
    with pytest.raises(StreamingQueryException, match="planned crash"):
        run_job(FaultInjectingSink(index, after_write=True))
    run_job(index)
    assert totals.rows == [(0, "Ashby", 11.0), (0, "Bray", 1.0)]
    assert index.rows == [(10, 9.0)]


def test_stale_profile_does_not_overwrite_newer_one_in_external_index(
    spark, tmp_path, log
):
    index = FakeUpsertSink("custid", "age")
    log.add(make_message(5, make_api_response(make_profile("ada", 50)), 9)).add(
        make_message(
            1, make_api_response(make_profile("ada", 30), make_profile("bo", 31))
        )
    )
    ProfileIngestion(spark, f"{tmp_path}/job", index=index).drain(log.stream())
    assert index.rows == [("ada", 50), ("bo", 31)]


def test_refresh_is_incremental_unless_earlier_history_changed(spark, tmp_path):
    table = FileStreamSource(
        spark, tmp_path / "history", f"{HISTORY_SCHEMA}, loaded_at timestamp"
    )
    table.add(*((n, n, 1.0, timestamp_at(0)) for n in range(50)))
    history = GrowingHistory(spark, f"parquet.`{table.folder}`", 1)

    def refresh_and_count_written_rows():
        files_before = set(history._snapshot.inputFiles())
        history.refresh()
        return [
            spark.read.parquet(file).count()
            for file in set(history._snapshot.inputFiles()) - files_before
        ]

    assert refresh_and_count_written_rows() == []
    table.add((50, 1, 1.0, timestamp_at(5)))
    assert refresh_and_count_written_rows() == [2]
    table.add((51, 1, 1.0, timestamp_at(3)))
    assert refresh_and_count_written_rows() == [2 * 52] and history.row_count == 52


def test_growing_history_appends_to_one_table_and_uses_dynamic_partition_pruning(
    spark, tmp_path, calls, capsys
):
    table = FileStreamSource(
        spark, tmp_path / "history", f"{HISTORY_SCHEMA}, loaded_at timestamp"
    )
    table.add(*((n, n, 1.0, timestamp_at(0)) for n in range(50)))
    transactions_df = make_df(
        spark,
        [(7, timestamp_at(9)), (None, timestamp_at(9))],
        "custid int, arrived_at timestamp",
    )
    lookup_calls = calls(LookupKeys, "lookup")

    def run_lookup():
        lookup_calls.clear()
        txn_ids = sorted(
            collect_tuples(history.matching(transactions_df).by_customer.rows, "txnno")
        )
        return txn_ids, {
            Path(file.removeprefix("file://"))
            for file in lookup_calls[0][1].inputFiles()
        }

    with session_settings(spark, {**NO_BROADCAST_CONF, ROWS_PER_BUCKET_CONF: 20}):
        history = GrowingHistory(spark, f"parquet.`{table.folder}`", 1)
        txn_ids_before, files_before = run_lookup()
        table.add(*((50 + n, n, 1.0, timestamp_at(5)) for n in range(50)))
        history.refresh()
        txn_ids_after, files_after = run_lookup()
        lookup_calls[0][1].explain("formatted")
    assert (txn_ids_before, txn_ids_after) == ([(7,)], [(7,), (57,)])
    assert (
        files_before < files_after
        and len({file.parent.parent for file in files_after}) == 1
    )
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*dynamicpruningexpression\(bucket", plan)
        and "EqualTo(custid,7)" in plan
    )
    history.close()
    assert not any(file.exists() for file in files_after)


@pytest.mark.parametrize("has_load_times", [True, False])
def test_refreshed_enrichment_picks_up_appended_history(
    spark, tmp_path, log, has_load_times
):
    table = FileStreamSource(
        spark,
        tmp_path / "history",
        f"{HISTORY_SCHEMA}, {'loaded_at' if has_load_times else 'other'} timestamp",
    )
    table.add((10, 1, 5.0, None), (20, None, 5.0, None))
    job = RefreshedEnrichment(
        spark, f"{tmp_path}/job", GrowingHistory(spark, f"parquet.`{table.folder}`", 1)
    )
    job.drain(log.add(make_message(0, make_transaction(1), 0)).stream())
    table.add((11, 1, 6.0, timestamp_at(5.5)), (None, 1, 7.0, timestamp_at(5.5)))
    job.drain(
        log.add(
            make_message(1, make_transaction(1), 5.9),
            make_message(2, make_transaction(1), 6),
        ).stream()
    )

    rows_visible_at_5s = 2 if has_load_times else 4
    assert sorted(collect_tuples(job.history_counts.read())) == [
        (0, 2, 2),
        (5, 2, rows_visible_at_5s),
        (6, rows_visible_at_5s, 4),
    ]
    assert sorted(collect_tuples(job.totals.read(), "batch_start", "transactsum")) == [
        (0, 1),
        (5, rows_visible_at_5s - 1),
        (6, 3),
    ]
    assert sorted(
        collect_tuples(job.index.read(), "txnno", "log_position.msg_offset")
    ) == [(10, 2), (11, 2)]
    assert job.rejects.read().count() == (1 if has_load_times else 2)


def test_repair_replay_is_idempotent_and_does_not_overwrite_newer_pairs(
    spark, tmp_path
):
    outputs = RepairableOutputs(
        spark,
        str(tmp_path),
        HistorySnapshot(make_df(spark, [(10, 1, 5.0)], HISTORY_SCHEMA)),
    )
    # Synthetic payloads; the malformed ones are intentional.
    outputs.load(
        messages(spark, '{"custid', make_transaction(1, amount=3), "beyond repair")
    )
    repaired_template = '{"custid": 1, "city": "Ashby", "transactamt": %d}'
    submissions = [
        (0, 1, "still {"),
        (0, 2, repaired_template % 4),
        (0, 3, repaired_template % 50),
        (1, 1, repaired_template % 600),
        (2, 1, None),
    ]
    repairs_df = make_df(
        spark,
        [
            ("t", 0, offset, timestamp_at(second), payload)
            for offset, second, payload in submissions
        ],
        tables.REPAIRS_SCHEMA,
    )
    for _ in range(2):
        outputs.replay(repairs_df)
    assert collect_tuples(outputs.totals.read()) == [(0, "Ashby", 7.0, 1)]
    assert collect_tuples(outputs.index.read(), "transactamt") == [(3.0,)]
    assert collect_tuples(outputs.quarantine.read(), "msg_value") == [
        ("beyond repair",)
    ]


def test_next_run_joins_against_history_from_daily_close(spark, tmp_path, log):
    ledger = HistoryLedger(spark, f"{tmp_path}/history")
    ledger.start(make_df(spark, [(10, 1, 5.0, None, None)], tables.HISTORY))
    ledger.close_day(
        messages(spark, [make_transaction(2, amount=7), make_transaction(None)])
    )
    ledger.close_day(
        messages(
            spark,
            [make_transaction(2, amount=7), make_transaction(None)],
            make_transaction(2, amount=8),
        )
    )
    job = TransactionEnrichment(
        spark, f"{tmp_path}/job", HistorySnapshot(ledger.read())
    )
    job.drain(log.add(make_message(0, make_transaction(2))).stream())
    assert sorted(collect_tuples(job.index.read(), "txnno", "amount")) == [
        (11, 7.0),
        (12, 8.0),
    ]
