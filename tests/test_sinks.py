import uuid

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    timestamp_at,
    row_multiset,
    make_df,
    make_message,
    make_transaction,
    collect_tuples,
)
from tidemill.operators.enrichment import CITY_TOTALS_SCHEMA, find_rejected_pair_sides
from tidemill.operators.history import HistorySnapshot
from tidemill.operators.transactions import decode_transactions
from tidemill.sinks.connectors import ConnectorIndex, elasticsearch_index, phoenix_table
from tidemill.sinks.console import ConsoleSink
from tidemill.sinks.jdbc import JdbcTable
from tidemill.sinks.joined_table import JoinedTable
from tidemill.sinks.rejected_pairs import RejectedPairs
from tidemill.sinks.text_batches import TextBatchSink
from tidemill.sources.tables import MESSAGES_SCHEMA

HISTORY_SCHEMA = "txnno bigint, custno bigint, amount double"


def transactions(spark, *payloads, first_offset=0):
    rows = [
        make_message(offset, value)
        for offset, value in enumerate(payloads, first_offset)
    ]
    return decode_transactions(make_df(spark, rows, MESSAGES_SCHEMA))


def test_text_sink_overwrites_only_rewritten_batch(spark, tmp_path):
    schema = "batch_start timestamp, out_line string"
    sink = TextBatchSink(spark, str(tmp_path))
    sink.write(
        make_df(
            spark,
            [
                (timestamp_at(0), '(a,"b",1)'),
                (timestamp_at(10), "(a,2)"),
                (timestamp_at(10), "(,3)"),
            ],
            schema,
        )
    )
    sink.write(make_df(spark, [(timestamp_at(10), "(a,9)")], schema))
    assert sorted(collect_tuples(sink.read())) == [(0, '(a,"b",1)'), (10, "(a,9)")]
    assert [
        file.read_text()
        for file in tmp_path.glob(f"batch={timestamp_at(10).timestamp():.0f}/*")
    ] == ["(a,9)\n"]


def test_text_sink_does_not_commit_temp_files_from_aborted_write(spark, tmp_path):
    stale_dir = (
        tmp_path
        / "_temporary/0/task_1_0001_m_000000"
        / f"batch={timestamp_at(0).timestamp():.0f}"
    )
    stale_dir.mkdir(parents=True)
    (stale_dir / "part-0.txt").write_text("(a,1)\n")
    sink = TextBatchSink(spark, str(tmp_path))
    sink.write(
        make_df(
            spark,
            [(timestamp_at(0), "(a,1)")],
            "batch_start timestamp, out_line string",
        )
    )
    assert collect_tuples(sink.read()) == [(0, "(a,1)")]


@pytest.fixture
def table(spark):
    return JdbcTable(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        "city_totals",
        CITY_TOTALS_SCHEMA,
    )


def test_jdbc_write_restarts_when_task_retry_duplicates_rows(spark, table, monkeypatch):
    original_append = table._append

    def append_duplicates_once(df, load_id):
        monkeypatch.undo()
        original_append(df.union(df), load_id)

    monkeypatch.setattr(table, "_append", append_duplicates_once)
    table.write(
        make_df(spark, [(timestamp_at(0), "Ashby", 1.0)], CITY_TOTALS_SCHEMA), 0
    )
    assert collect_tuples(table.read()) == [(0, "Ashby", 1.0)]


def test_jdbc_replay_of_partial_load_leaves_no_duplicates(spark, table):
    assert not table.has_loads()
    second_load = [(timestamp_at(1), "Ashby", 2.0), (timestamp_at(1), None, None)]
    table.write(
        make_df(spark, [(timestamp_at(0), "Ashby", 1.0)], CITY_TOTALS_SCHEMA), 0
    )
    table.write(make_df(spark, second_load[:1], CITY_TOTALS_SCHEMA), 1)
    table.write(make_df(spark, second_load, CITY_TOTALS_SCHEMA), 1)
    assert table.has_loads()
    assert row_multiset(table.read()) == {
        (0, "Ashby", 1.0): 1,
        (1, "Ashby", 2.0): 1,
        (1, None, None): 1,
    }


def test_jdbc_load_overwrites_only_matching_batches(spark, table):
    table.write(
        make_df(
            spark,
            [(timestamp_at(0), "Ashby", 9.0), (timestamp_at(1), "Ashby", 1.0)],
            CITY_TOTALS_SCHEMA,
        ),
        0,
    )
    table.write(
        make_df(
            spark,
            [(timestamp_at(0), "Ashby", 11.0), (timestamp_at(0), "Bray", 2.0)],
            CITY_TOTALS_SCHEMA,
        ),
        1,
    )
    assert sorted(collect_tuples(table.read())) == [
        (0, "Ashby", 11.0),
        (0, "Bray", 2.0),
        (1, "Ashby", 1.0),
    ]


def test_connector_sink_drops_metadata_columns(spark, tmp_path):
    sink = ConnectorIndex("json", {"path": str(tmp_path)})
    sink.write(
        make_df(spark, [("ada", 1, 2)], "custid string, log_position int, version int"),
        0,
    )
    assert collect_tuples(spark.read.text(str(tmp_path))) == [('{"custid":"ada"}',)]


def test_connector_options_include_key_and_repr_hides_credentials():
    # Dummy password, not a real credential.
    index = elasticsearch_index(
        "search-1:9200", "visitors", "custid", {"es.net.http.auth.pass": "made-up"}
    )
    assert (
        index.options.items()
        >= {"es.resource": "visitors", "es.mapping.id": "custid"}.items()
    )
    assert "made-up" not in repr(index)
    assert phoenix_table("keeper:2181", "joined").options == {
        "zkUrl": "keeper:2181",
        "table": "joined",
    }


def test_console_sink_shows_first_rows_untruncated(spark, capsys):
    df = spark.range(5).select(F.concat(F.lit("x" * 40), "id").alias("text"))
    ConsoleSink("Texts", 2, [F.desc("text")]).write(df, 7)
    stdout = capsys.readouterr().out
    assert "Texts, trigger 7" in stdout
    assert [n for n in range(5) if f"{'x' * 40}{n}" in stdout] == [3, 4]


def test_upsert_is_idempotent_and_quarantines_invalid_rows(spark, tmp_path):
    history = HistorySnapshot(
        make_df(
            spark,
            [(10, 1, 5.0), (None, 1, 6.0), (20, 2, 7.0), (30, 3, 8.0)],
            HISTORY_SCHEMA,
        )
    )
    table = JoinedTable(spark, str(tmp_path), history, max_length=5)
    table.write(transactions(spark, make_transaction(1), make_transaction(2)), 0)
    updates_df = transactions(
        spark,
        make_transaction(1, "Too long"),
        make_transaction(2, None),
        make_transaction(3),
        first_offset=2,
    )
    for _ in range(2):
        table.write(updates_df, 1)
        outcomes = sorted(collect_tuples(table.outcomes(1), "txnno", "city", "outcome"))
        assert outcomes == [
            (10, "Ashby", "kept"),
            (20, None, "updated"),
            (30, "Ashby", "inserted"),
        ]
    assert row_multiset(
        table.quarantine.read(), "txnno", "amount", "city", "reason"
    ) == {
        (None, 6.0, "Ashby", "no_txnno"): 1,
        (None, 6.0, "Too long", "no_txnno"): 1,
        (10, 5.0, "Too long", "city_too_long"): 1,
    }


@pytest.mark.usefixtures("as_if_large")
def test_rejected_pairs_store_join_sides_instead_of_cross_product(spark, tmp_path):
    rejects = RejectedPairs(spark, str(tmp_path))
    transactions_df = transactions(spark, *[make_transaction(1)] * 40)
    rejects.write(
        find_rejected_pair_sides(
            transactions_df,
            HistorySnapshot(
                make_df(spark, [(None, 1, 5.0)] * 30, HISTORY_SCHEMA)
            ).matching(transactions_df),
        ),
        0,
    )
    assert rejects.read().count() == 30 * 40
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 30 + 40
    )
