"""Compare approximate aggregations with exact results on the recorded and edge-case datasets."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.awkward import write_edge_case_tables
from tests.compare import connect
from tests.rows import FileStreamSource, make_message, collect_tuples
from tidemill.plans import clicks, transactions
from tidemill.plans.shared_sql import TRANSACTIONS_CTE
from tidemill.session import BYTES_PER_TRIGGER_CONF, session_settings
from tidemill.sources.tables import read_table
from tidemill.streaming.clicks import ClickReach, HeavyTokens


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request, spark, stored_tables, tmp_path):
    if request.param == "awkward":
        write_edge_case_tables(tmp_path)
    with session_settings(spark, {BYTES_PER_TRIGGER_CONF: 1}):
        yield str(tmp_path if request.param == "awkward" else stored_tables / "sf0.01")


def split_words(text):
    return [word for word in (text or "").split(" ") if word]


def assert_heavy_token_bounds(heavy_hitters, exact_counts):
    total = exact_counts.total()
    assert {token for token, _, _ in heavy_hitters} >= {
        token for token, n in exact_counts.items() if n * 500 >= total
    }
    for token, estimate, reported_total in heavy_hitters:
        assert reported_total == total
        assert exact_counts[token] * 1000 >= total
        assert 0 <= exact_counts[token] - estimate <= total / 1000


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    messages_df = read_table(spark, data_dir, "click_messages")
    messages_by_hour = defaultdict(list)
    for arrival_seconds, key, value in collect_tuples(
        messages_df, "arrived_at", "msg_key", "msg_value"
    ):
        for hour in (arrival_seconds // 3600 * 3600, None):
            messages_by_hour[hour].append((key, value))

    estimates = collect_tuples(clicks.click_distinct_approx(spark, data_dir))
    assert Counter(row[0] for row in estimates) == Counter(messages_by_hour.keys())
    for hour, message_count, distinct_visitors, distinct_tokens in estimates:
        rows = messages_by_hour[hour]
        assert message_count == len(rows)
        assert distinct_visitors == pytest.approx(
            len({key for key, _ in rows} - {None}), rel=0.05
        )
        assert distinct_tokens == pytest.approx(
            len({word for _, value in rows for word in split_words(value)}), rel=0.05
        )


def test_sketch_size_is_bounded_at_high_cardinality(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed")
    for batch_id in range(2):
        source.add(
            make_message(
                batch_id,
                " ".join(
                    map(str, range(batch_id * 50_000, batch_id * 50_000 + 100_000))
                ),
            )
        )
    job = ClickReach(spark, str(tmp_path / "job"))
    job.drain(source.stream())
    assert len(job.sketches.read().first().tokens) < 20_000
    assert job.estimates().first()[1:] == (2, 0, pytest.approx(150_000, rel=0.05))


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    values = collect_tuples(read_table(spark, data_dir, "click_messages"), "msg_value")
    exact_counts = Counter(word for (value,) in values for word in split_words(value))
    assert_heavy_token_bounds(
        collect_tuples(clicks.click_heavy_tokens(spark, data_dir)), exact_counts
    )


def test_heavy_hitters_are_retained_across_restarts_with_many_rare_tokens(
    spark, tmp_path
):
    rng = random.Random(4)
    source = FileStreamSource(spark, tmp_path / "feed")
    exact_counts = Counter()
    for batch_id, burst in enumerate([["early"] * 70, [], ["late"] * 70]):
        words = (
            [f"rare{batch_id}-{rng.randrange(4000)}" for _ in range(10_000)]
            + ["steady"] * 21
            + burst
        )
        exact_counts.update(words)
        source.add(make_message(batch_id, " ".join(words)))
        job = HeavyTokens(spark, str(tmp_path / "job"))
        job.drain(source.stream())
        assert job.latest_summary().count() <= 2001
    heavy_hitters = collect_tuples(job.heavy_tokens())
    assert {token for token, _, _ in heavy_hitters} == {"early", "steady", "late"}
    assert_heavy_token_bounds(heavy_hitters, exact_counts)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    query = f"""WITH {TRANSACTIONS_CTE}
        SELECT city, list(transactamt ORDER BY transactamt) FROM transactions WHERE transactamt NOT NULL GROUP BY 1"""
    amounts_by_city = dict(connect(data_dir).sql(query).fetchall())

    estimates = collect_tuples(transactions.txn_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts_by_city)
    for city, n, *quantiles in estimates:
        assert n == len(amounts_by_city[city])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(amounts_by_city[city], value) + 1,
                bisect_right(amounts_by_city[city], value) + 1,
            )
            assert any(abs(rank - probability * n) <= 0.005 * n + 1 for rank in ranks)
