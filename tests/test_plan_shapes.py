"""Physical plan tests: column pruning, predicate pushdown, JSON parsing and shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from tests.rows import timestamp_at
from tidemill.operators.transactions import decode_transactions
from tidemill.plans import auctions, courses, logs, profiles
from tidemill.session import session_settings
from tidemill.sources.tables import read_table, stream_table
from tidemill.streaming.clicks import ClickCounts
from tidemill.streaming.resume import ResumedFromCommits


@pytest.fixture
def data_dir(stored_tables):
    return str(stored_tables / "sf0.001")


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "audit",
    [logs.offset_ranges, logs.offset_gaps, logs.partition_skew, logs.batch_activity],
)
def test_audits_prune_message_value_column(spark, data_dir, explained, audit):
    assert "msg_value" not in explained(audit(spark, data_dir))


def test_filters_on_decoded_rows_are_pushed_down_without_reparsing(
    spark, data_dir, explained
):
    decoded_df = decode_transactions(
        read_table(spark, data_dir, "txn_messages"), ["custid"]
    )
    plan = explained(
        decoded_df.filter(
            (F.col("arrived_at") < F.lit(timestamp_at(60))) & (F.col("custid") > 0)
        )
    )
    assert "LessThan(arrived_at" in plan
    assert plan.count("from_json") == explained(decoded_df).count("from_json")
    assert "Exchange" not in operators(plan)


@pytest.mark.parametrize(
    "report",
    [
        profiles.profile_first_result,
        profiles.profile_ingestion_funnel,
        profiles.profile_geo_grid,
    ],
)
def test_profile_reports_parse_each_message_once(spark, data_dir, explained, report):
    assert explained(report(spark, data_dir)).count("from_json") == 1


@pytest.mark.parametrize(
    ("log", "group"),
    [("click_messages", "click_counter"), ("txn_messages", "txn_loader")],
)
def test_resumed_job_pushes_down_offset_filters(
    spark, data_dir, tmp_path, capsys, log, group
):
    job = ResumedFromCommits(
        ClickCounts(spark, str(tmp_path)),
        group,
        read_table(spark, data_dir, "offset_commits"),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        job.drain(stream_table(spark, data_dir, log)).explain()
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset", capsys.readouterr().out
    )


def test_index_uses_partial_aggregation_before_shuffle(spark, data_dir, explained):
    plan_nodes = operators(explained(profiles.profile_age_audit(spark, data_dir)))
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")
    assert "Window" not in plan_nodes


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, explained):
    assert "WindowGroupLimit Exchange" in " ".join(
        operators(explained(courses.token_batch_preview(spark, data_dir)))
    )


def test_item_summary_scans_source_once(spark, data_dir, explained):
    assert (
        operators(explained(auctions.auction_item_summary(spark, data_dir))).count(
            "Scan"
        )
        == 1
    )
