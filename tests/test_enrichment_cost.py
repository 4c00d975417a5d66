"""Read and shuffle costs of the transaction jobs, and correctness of their optimizations on edge cases."""

import math
import re
import uuid
from collections import Counter
from contextlib import closing, contextmanager

import pytest
from pyspark.sql import functions as F

from tests.conftest import LARGE_DATA_CONF
from tests.rows import (
    FileStreamSource,
    timestamp_at,
    row_multiset,
    make_df,
    make_message,
    make_transaction,
    collect_tuples,
)
from tidemill.operators.enrichment import (
    DOCUMENTS_SCHEMA,
    build_index_documents,
    merge_documents,
    find_rejected_pair_sides,
)
from tidemill.operators.history import GrowingHistory, HistorySnapshot, snapshot_drift
from tidemill.operators.sieves import BLOOM_FILTER_BITS_CONF
from tidemill.operators.transactions import decode_transactions
from tidemill.session import MAX_IN_LIST_KEYS, ROWS_PER_TASK_CONF, session_settings
from tidemill.streaming.enrichment import (
    RefreshedEnrichment,
    TransactionEnrichment,
    TransactionIndexer,
)

HISTORY_SCHEMA = "txnno bigint, custno bigint, amount double, loaded_at timestamp"


@contextmanager
def counted_work(spark):
    """Collect metrics for the Spark jobs run in the block: rows ``read``, rows ``shuffled`` and shuffle ``bytes``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            metrics.update(bytes=stage.shuffleWriteBytes())


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "log")


@pytest.fixture
def table(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "history", HISTORY_SCHEMA)


def read_source_table(spark, source):
    return spark.read.parquet(str(source.folder))


def open_growing_history(spark, table):
    return closing(GrowingHistory(spark, f"parquet.`{table.folder}`", 1))


def test_micro_batch_scans_messages_once_for_offsets_counts_and_transactions(
    spark, tmp_path, log, table
):
    log.add(*(make_message(n, make_transaction(n % 3), n % 7) for n in range(3000)))
    with open_growing_history(
        spark, table.add((10, 1, 5.0, None))
    ) as history, counted_work(spark) as metrics:
        RefreshedEnrichment(spark, f"{tmp_path}/job", history).process(
            read_source_table(spark, log), 0
        )
    assert 3000 <= metrics["read"] < 2 * 3000


def test_counts_each_message_once_regardless_of_transaction_count(
    spark, tmp_path, log, table
):
    # Synthetic payloads, some intentionally malformed.
    payloads = [
        make_transaction(1),
        [make_transaction(1), make_transaction(None), {}],
        [],
        " [ ] ",
        None,
        "",
        '{"custid',
        [None],
        "7",
    ]
    messages = [make_message(n, payload, n) for n, payload in enumerate(payloads)]
    with open_growing_history(spark, table.add((10, 1, 5.0, None))) as history:
        job = RefreshedEnrichment(spark, f"{tmp_path}/job", history)
        table.add((11, None, 5.0, timestamp_at(2)))
        job.drain(log.add(*messages, messages[0]).stream())
    offsets = row_multiset(
        job.offsets.read(), "batch_start", "from_offset", "until_offset", "n"
    )
    assert offsets == Counter((n, n, n + 1, 1 if n else 2) for n in range(9))
    assert row_multiset(job.history_counts.read()) == Counter(
        (n, 1 + (n > 2), 1 + (n >= 2)) for n in range(9)
    )
    assert sorted(collect_tuples(job.totals.read())) == [
        (0, "Ashby", 2.0),
        (1, "Ashby", 1.0),
    ]


def test_snapshot_is_not_rescanned_to_count_loads(spark, table):
    table.add(*((n, n, 1.0, timestamp_at(n % 5)) for n in range(1000)))
    with counted_work(spark) as metrics, open_growing_history(spark, table) as history:
        assert history.row_count == 1000
    assert metrics["read"] <= 3 * 1000


def test_snapshot_drift_scans_inputs_once(spark, log, table):
    log.add(*(make_message(n, None, 3600 * (n % 3)) for n in range(1000)))
    table.add(
        (1, 1, 1.0, timestamp_at(0)),
        (1, 1, 1.0, timestamp_at(0)),
        (2, None, None, timestamp_at(0.5)),
        (None, 1, 1.0, timestamp_at(7200)),
    )
    with counted_work(spark) as metrics:
        drift_df = snapshot_drift(
            read_source_table(spark, log),
            make_df(spark, [], HISTORY_SCHEMA),
            read_source_table(spark, table),
            1,
        )
        assert sorted(collect_tuples(drift_df, "batch_start", "table_rows")) == [
            (0, 2),
            (3600, 3),
            (7200, 4),
        ]
    assert metrics["read"] == 1000 + 4


def test_backlog_lookup_avoids_shuffling_history_rows(spark, table):
    num_customers = MAX_IN_LIST_KEYS + 1
    table.add(*((n, n % num_customers, 1.0, None) for n in range(30 * num_customers)))
    transactions_df = spark.range(num_customers).select(
        F.col("id").alias("custid"), F.lit(timestamp_at(0)).alias("arrived_at")
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), open_growing_history(spark, table) as history:
        with counted_work(spark) as metrics:
            matched_history = history.matching(transactions_df)
        assert (
            metrics["shuffled"]
            < matched_history.by_customer.rows.count()
            == 30 * num_customers
        )


def test_bloom_filter_false_positives_do_not_reach_outputs(spark, tmp_path, log, table):
    num_customers = MAX_IN_LIST_KEYS + 1
    table.add(
        *(
            (txnno, n, 1.0, None)
            for n in [None, *range(2 * num_customers)]
            for txnno in (n, None)
        )
    )
    log.add(
        *(make_message(n, make_transaction(n)) for n in range(num_customers)),
        make_message(num_customers, make_transaction(None)),
    )
    with session_settings(spark, {BLOOM_FILTER_BITS_CONF: 7}), open_growing_history(
        spark, table
    ) as history:
        job = RefreshedEnrichment(spark, f"{tmp_path}/job", history)
        job.drain(log.stream())
    assert collect_tuples(job.totals.read()) == [(0, "Ashby", 2.0 * num_customers)]
    assert (
        row_multiset(job.index.read(), "txnno")
        == row_multiset(job.rejects.read(), "custid")
        == Counter(zip(range(num_customers)))
    )


def test_restarted_job_does_not_rescan_snapshot_for_rejects(
    spark, tmp_path, log, table
):
    table.add(*((n or None, n % 10, 1.0, None) for n in range(3000)))
    batch_df = read_source_table(spark, log.add(make_message(0, make_transaction(0))))
    with closing(HistorySnapshot(read_source_table(spark, table))) as history:
        TransactionEnrichment(spark, f"{tmp_path}/job", history).process(batch_df, 0)
        job = TransactionEnrichment(spark, f"{tmp_path}/job", history)
        with counted_work(spark) as metrics:
            job.process(batch_df, 0)
    assert 3000 <= metrics["read"] < 2 * 3000
    assert collect_tuples(job.rejects.read(), "txnno", "custid") == [(None, 0)]


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
@pytest.mark.parametrize(
    ("grows", "other_customers"), [(False, 0), (False, 50), (True, 0)]
)
def test_null_key_subset_yields_same_rejects_as_full_history(
    spark, log, table, settings, grows, other_customers
):
    table.add(
        *[(None, 1, 5.0, None)] * 2,
        (10, 1, 5.0, None),
        (11, 2, 5.0, None),
        (None, None, 5.0, None),
    )
    table.add(
        (None, 3, None, timestamp_at(5)),
        *((None, 100 + n, 1.0, None) for n in range(other_customers)),
    )
    payload = [make_transaction(custid) for custid in (1, 1, 2, 3, 4, None)] + [
        make_transaction(1, None, None)
    ]
    transactions_df = decode_transactions(
        read_source_table(
            spark, log.add(make_message(0, payload, 0), make_message(1, payload, 9))
        )
    )
    with session_settings(spark, settings):
        with (
            open_growing_history(spark, table)
            if grows
            else closing(HistorySnapshot(read_source_table(spark, table)))
        ) as history:
            matched_history = history.matching(transactions_df)
            rejects = row_multiset(
                find_rejected_pair_sides(
                    transactions_df, history.keyless_part(matched_history)
                )
            )
            assert rejects == row_multiset(
                find_rejected_pair_sides(transactions_df, matched_history)
            )
    assert rejects.total() == (10 if grows else 11)


def test_indexer_does_not_shuffle_one_row_per_customer_per_task(spark, tmp_path, table):
    def measure_shuffle_bytes(history, num_tasks):
        batch_df = spark.range(500 * num_tasks, numPartitions=num_tasks).selectExpr(
            "'t' AS topic",
            "0L AS partition_no",
            "id AS msg_offset",
            "timestamp_seconds(id) AS arrived_at",
            "to_json(named_struct('custid', id % 500, 'city', sha2(string(id), 512))) AS msg_value",
        )
        job = TransactionIndexer(spark, f"{tmp_path}/job-{num_tasks}", history)
        with session_settings(spark, {ROWS_PER_TASK_CONF: 100}), counted_work(
            spark
        ) as metrics:
            job.process(batch_df, 0)
        assert collect_tuples(job.index.read(), "txnno", "log_position.msg_offset") == [
            (10, 500 * num_tasks - 1)
        ]
        return metrics["bytes"]

    with closing(
        HistorySnapshot(read_source_table(spark, table.add((10, 499, 5.0, None))))
    ) as history:
        assert measure_shuffle_bytes(history, num_tasks=8) < 2 * measure_shuffle_bytes(
            history, num_tasks=2
        )


@pytest.mark.parametrize("bits", [26, 6], ids=["sparse sieve", "full sieve"])
def test_backlog_index_matches_index_built_from_all_transactions(
    spark, tmp_path, log, table, bits
):
    edge_case_rows = [
        (7, 1, None),
        (7, 1, 2.0),
        (7, 2, 1.0),
        (8, 3, None),
        (8, 3, None),
        (None, 3, 1.0),
        (9, None, 1.0),
    ]
    table.add(
        *((*row, None) for row in edge_case_rows),
        *((100 + n, n, 1.0, None) for n in range(101)),
    )
    log.add(
        *(
            make_message(
                n,
                [make_transaction(n % 100, None, n), make_transaction(n % 7 or None)],
                n % 3,
            )
            for n in range(600)
        )
    )
    null_timestamp_messages = [
        ("t", 0, 600 + custid, None, None, f'{{"custid": {custid}}}')
        for custid in (5, 100, 100)
    ]
    batch_df = read_source_table(
        spark, log.add(*null_timestamp_messages, make_message(800, None))
    )
    with closing(HistorySnapshot(read_source_table(spark, table))) as history:
        job = TransactionIndexer(spark, f"{tmp_path}/job", history)
        with session_settings(
            spark, {ROWS_PER_TASK_CONF: 100, BLOOM_FILTER_BITS_CONF: bits}
        ):
            job.process(batch_df, 0)
        transactions_df = decode_transactions(batch_df)
        expected = row_multiset(
            build_index_documents(transactions_df, history.matching(transactions_df))
        )
    assert row_multiset(job.index.read()) == expected and expected.total() == 102


def test_merge_documents_does_not_duplicate_log_position_in_shuffle(spark, capsys):
    merge_documents(
        make_df(
            spark, [(1, 1, None, None, 1.0, 1.0, (0, "t", 0, 0, 0))], DOCUMENTS_SCHEMA
        )
    ).explain("formatted")
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out) == ["2"]


def test_merge_documents_orders_by_log_position_then_amount(spark):
    def make_document(txnno, offset, amount, custid=None, city=None):
        return txnno, custid, city, city, amount, None, (0, "t", 0, offset, 0)

    rows = [
        make_document(1, 0, 9.0, 9, "Bray"),
        make_document(1, 1, None),
        make_document(None, 0, 1.0),
        make_document(None, 0, 1.0),
    ]
    rows += [
        make_document(2, 0, None),
        make_document(2, 0, -1.0),
        make_document(3, 0, math.nan),
        make_document(3, 0, math.inf),
    ]
    merged_df = merge_documents(make_df(spark, rows, DOCUMENTS_SCHEMA)).withColumn(
        "amount", F.col("amount").cast("string")
    )
    expected = [
        (1, None, None, None),
        (None, None, None, "1.0"),
        (2, None, None, "-1.0"),
        (3, None, None, "NaN"),
    ]
    assert row_multiset(merged_df, "txnno", "custid", "city", "amount") == Counter(
        expected
    )
