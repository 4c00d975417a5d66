"""Compare every plan that has an exact result against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.cases import PLAN_SQL
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_CONF
from tidemill.cli import discover_plans
from tidemill.session import BYTES_PER_TRIGGER_CONF, session_settings


def parametrize_plans(plans):
    return pytest.mark.parametrize("plan", plans, ids=lambda plan: plan.__name__)


@contextmanager
def running_ahead(request, spark, data_dir):
    """Run the selected plans of a test class concurrently, since small jobs leave most cores idle."""
    plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            plan: pool.submit(lambda plan: plan(spark, str(data_dir)).toArrow(), plan)
            for plan in plans
        }
    finally:
        pool.shutdown(cancel_futures=True)


class TestOnRecordedFeeds:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, stored_tables):
        with running_ahead(request, spark, stored_tables / "sf0.01") as futures:
            yield futures

    @parametrize_plans(PLAN_SQL)
    def test_matches_sql(self, results, stored_tables, plan):
        assert (
            assert_matches_sql(
                results[plan].result(), PLAN_SQL[plan], stored_tables / "sf0.01"
            )
            > 0
        )


class TestOnEdgeCaseRows:
    """Run with one file per trigger, out-of-order input and skew handling forced on for every join."""

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, spark, tmp_path_factory):
        folder = tmp_path_factory.mktemp("awkward")
        write_edge_case_tables(folder)
        return folder

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        with session_settings(spark, {**LARGE_DATA_CONF, BYTES_PER_TRIGGER_CONF: 1}):
            with running_ahead(request, spark, data_dir) as futures:
                yield futures

    @parametrize_plans(PLAN_SQL)
    def test_matches_sql(self, results, data_dir, plan):
        assert assert_matches_sql(results[plan].result(), PLAN_SQL[plan], data_dir) > 0


class TestOnEmptyTables:
    # These plans return a global aggregate or a fixed set of rows, even for empty input.
    ROWS_WITHOUT_INPUT = {"click_distinct_approx": 1, "txn_arrival_delays": 7}

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, tmp_path_factory):
        folder = tmp_path_factory.mktemp("empty")
        write_empty_tables(folder)
        with running_ahead(request, spark, folder) as futures:
            yield futures

    @parametrize_plans(discover_plans().values())
    def test_returns_expected_row_count(self, results, plan):
        assert results[plan].result().num_rows == self.ROWS_WITHOUT_INPUT.get(
            plan.__name__, 0
        )
