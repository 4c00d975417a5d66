"""Check reports on small synthetic inputs against hand-computed results."""

import pytest

from tests.rows import (
    append_parquet_file,
    make_api_response,
    timestamp_at,
    make_message,
    make_profile,
    make_transaction,
    collect_tuples,
)
from tidemill.plans import clicks, logs, profiles, transactions
from tidemill.sources.tables import SCHEMAS


@pytest.fixture
def report(spark, tmp_path):
    def run_report(plan, **tables):
        for name, schema in SCHEMAS.items():
            append_parquet_file(
                tmp_path / f"{name}.parquet", tables.get(name, []), schema
            )
        return sorted(collect_tuples(plan(spark, str(tmp_path))))

    return run_report


def test_offset_gaps(report):
    messages = [
        make_message(3, None),
        make_message(4, ""),
        make_message(7, "", 5),
        make_message(2**20, "", 9),
        make_message(9, "", partition=1),
    ]
    assert report(
        logs.offset_gaps, txn_messages=messages, click_messages=[make_message(5, "")]
    ) == [
        ("txn_messages", "t", 0, 5, 7, 2, 5),
        ("txn_messages", "t", 0, 8, 2**20, 2**20 - 8, 9),
    ]


def test_consumer_lag(report):
    messages = [
        make_message(1, "", 10),
        make_message(5, "", 30),
        make_message(6, "", 20),
    ]
    commits = [
        ("a", 0, 6, 1),
        ("a", 0, 2, 2),
        ("b", 0, 1, 1),
        ("b", 0, 7, 1),
        ("b", 1, 4, 1),
    ]
    commit_rows = [
        (group, "t", partition, offset, timestamp_at(second))
        for group, partition, offset, second in commits
    ]
    assert report(
        logs.consumer_lag, txn_messages=messages, offset_commits=commit_rows
    ) == [
        ("a", "t", 0, 2, 7, 2, 20),
        ("b", "t", 0, 7, 7, 0, None),
        ("b", "t", 1, 4, None, 0, None),
    ]


def test_partition_skew(report):
    messages = [
        make_message(offset, "", key=key)
        for offset, key in enumerate(["b", "b", "a", "a", None, None, None])
    ]
    assert report(
        logs.partition_skew,
        click_messages=[*messages, make_message(0, "", partition=1)],
    ) == [
        ("click_messages", "t", 0, 7, 1.75, "a", 2),
        ("click_messages", "t", 1, 1, 0.25, None, 0),
    ]


def test_customer_city_history(report):
    city_updates = [
        ("Ashby", "30"),
        ("Ashby", "10"),
        ("Bray", "20"),
        ("Ashby", "15"),
        (None, "25"),
        ("Cork", "61"),
    ]
    payloads = (
        make_transaction(1, city, updts=f"2024-01-31 18:00:{second}.0")
        for city, second in city_updates
    )
    assert report(
        transactions.customer_city_history,
        txn_messages=[make_message(*row) for row in enumerate(payloads)],
    ) == [
        (1, 1, "Ashby", 10, 20, 2),
        (1, 2, "Bray", 20, 30, 1),
        (1, 3, "Ashby", 30, None, 1),
    ]


def test_click_trending_tokens(report):
    messages = [
        make_message(0, "b a  a"),
        make_message(1, "a b b b c", 600),
        make_message(2, "c", 1800),
    ]
    assert report(clicks.click_trending_tokens, click_messages=messages) == [
        (0, 1, "a", 2, 0),
        (0, 2, "b", 1, 0),
        (600, 1, "b", 3, 1),
        (600, 2, "c", 1, 0),
        (1800, 1, "c", 1, 0),
    ]


def test_click_purchase_funnel(report):
    clicks_by_visitor = {
        "buyer": [(0, "view x"), (1800, " cart"), (3600, "buy")],
        "hasty": [(0, "cart"), (5, "view"), (5, "cart"), (9, "buy")],
        "slow": [(0, "view"), (1, "cart"), (1802, "buy")],
        None: [(0, "view")],
    }
    events = [
        (key, *click)
        for key, visitor_clicks in clicks_by_visitor.items()
        for click in visitor_clicks
    ]
    messages = [
        make_message(offset, text, second, key=key)
        for offset, (key, second, text) in enumerate(events)
    ]
    assert report(clicks.click_purchase_funnel, click_messages=messages) == [
        (0, 4, 3, 2, 1)
    ]


def test_txn_schema_drift(report):
    date_fields = {"createdt": "x", "updts": "x"}
    drifted_records = [
        make_transaction(1.5, None, updts="x", City=1),
        make_transaction("1", **date_fields),
    ]
    messages = [
        make_message(0, make_transaction(1, **date_fields)),
        make_message(1, drifted_records, 7),
        make_message(2, "not json"),
    ]
    assert report(transactions.txn_schema_drift, txn_messages=messages) == [
        (0, "City", "undeclared", 1, 7),
        (0, "city", "null", 1, 7),
        (0, "createdt", "missing", 1, 7),
        (0, "custid", "wrong_type", 2, 7),
    ]


def test_txn_retry_dedup(report):
    duplicates = [
        make_message(0, "x", 900),
        make_message(1, "x", 5, partition=1),
        make_message(2, "x", 5),
    ]
    distinct_messages = [
        make_message(3, "x", key="k"),
        make_message(4, None),
        make_message(0, "x", topic="u"),
    ]
    assert report(
        transactions.txn_retry_dedup, txn_messages=duplicates + distinct_messages
    ) == [
        ("t", 0, 2, 5, None, "x", 3),
        ("t", 0, 3, 0, "k", "x", 1),
        ("u", 0, 0, 0, None, "x", 1),
    ]


def test_profile_ingestion_funnel(report):
    first_response = make_api_response(
        make_profile("ada", 25),
        make_profile("ada"),
        make_profile(None),
        make_profile(None, None),
    )
    messages = [
        make_message(0, first_response),
        make_message(1, "broken"),
        make_message(
            2, make_api_response(make_profile("ada"), make_profile("bo")), 3600
        ),
    ]
    assert report(profiles.profile_ingestion_funnel, profile_messages=messages) == [
        (0, 2, 1, 4, 2, 1, 1, 0),
        (3600, 1, 0, 2, 0, 0, 1, 1),
    ]


def test_profile_change_log(report):
    later_response = make_api_response(
        make_profile("ada", 20), make_profile("ada", 34, email=None)
    )
    messages = [
        make_message(0, later_response, 9),
        make_message(1, make_api_response(make_profile("ada"), make_profile("ada"))),
    ]
    assert report(profiles.profile_change_log, profile_messages=messages) == [
        ("ada", 1, 0, "insert", None),
        ("ada", 2, 0, "same", ""),
        ("ada", 3, 9, "update", "age,email"),
    ]
