"""Tests for the geographic clustering, recommendation and amount prediction models."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.rows import make_df, messages, make_transaction, collect_tuples
from tidemill.operators.auctions import valid_bids
from tidemill.operators.clustering import assign_regions
from tidemill.operators.recommendations import fit_preference_model
from tidemill.operators.scoring import AmountModel, compute_customer_means
from tidemill.operators.transactions import decode_transactions
from tidemill.plans.profiles import profile_geo_clusters
from tidemill.sources.tables import read_table

COORDINATES_SCHEMA = "latitude double, longitude double"
BIDS_SCHEMA = "bidder string, item string"


def assert_valid_clusters(clustered_df):
    table = np.array(
        collect_tuples(
            clustered_df,
            "latitude",
            "longitude",
            "center_latitude",
            "center_longitude",
            "region_no",
        )
    )
    points = table[:, :2]
    assigned_centers = table[:, 2:4]
    regions = table[:, 4]
    assert sorted(set(regions)) == list(range(min(8, len(np.unique(points, axis=0)))))
    for region in set(regions):
        assert np.allclose(
            assigned_centers[regions == region], points[regions == region].mean(axis=0)
        )
    assigned_sq_dist = ((points - assigned_centers) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - np.unique(assigned_centers, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.99
    assert assigned_sq_dist.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2


def test_clusters_recorded_visitor_locations(spark, stored_tables):
    assert_valid_clusters(profile_geo_clusters(spark, str(stored_tables / "sf0.01")))


@pytest.mark.parametrize(
    "places",
    [
        [(0.1, 0.1)] * 3,
        [(0.0, 1.0), (-0.0, 1.0), (5.0, 5.0), (-90.0, 180.0)],
        [(1.0, 1.0)] * 300 + [(1 + n / 1000, 1.0) for n in range(1, 8)],
        [(float(n // 20), float(n % 20)) for n in range(400)],
    ],
    ids=["one place", "three places", "one crowded place", "an even grid"],
)
def test_clusters_edge_case_locations(spark, places):
    clustered_df = assign_regions(make_df(spark, places, COORDINATES_SCHEMA))
    assert clustered_df.count() == len(places)
    assert_valid_clusters(clustered_df)


def collect_recommendations(model):
    recommendations = defaultdict(list)
    for bidder, rank, item, _ in sorted(collect_tuples(model.recommend(5))):
        recommendations[bidder].append(item)
        assert rank == len(recommendations[bidder])
    return recommendations


def test_recommendations_beat_popularity_baseline_on_held_out_items(
    spark, stored_tables
):
    bids = collect_tuples(
        valid_bids(read_table(spark, str(stored_tables / "sf0.1"), "auction_lines")),
        "bidder",
        "item",
    )
    items_by_bidder = defaultdict(set)
    for bidder, item in sorted(bids):
        if bidder and item:
            items_by_bidder[bidder].add(item)
    rng = random.Random(6)
    held_out = {
        bidder: rng.choice(sorted(items))
        for bidder, items in items_by_bidder.items()
        if len(items) > 1
    }
    training = [(bidder, item) for bidder, item in bids if held_out.get(bidder) != item]

    recommendations = collect_recommendations(
        fit_preference_model(make_df(spark, training, BIDS_SCHEMA))
    )
    popular_items = [
        item for item, _ in Counter(item for _, item in set(training)).most_common(70)
    ]
    hits = baseline_hits = 0
    for bidder, held_out_item in held_out.items():
        seen = items_by_bidder[bidder] - {held_out_item}
        assert len(set(recommendations[bidder]) - seen) == 5
        hits += held_out_item in recommendations[bidder]
        baseline_hits += (
            held_out_item in [item for item in popular_items if item not in seen][:5]
        )
    assert recommendations.keys() == items_by_bidder.keys()
    assert hits > 1.4 * baseline_hits


def test_recommendations_with_few_unseen_items(spark):
    catalogue = [f"item{n}" for n in range(9)]
    bids = (
        [("all", item) for item in catalogue]
        + [("most", item) for item in catalogue[2:]]
        + [("one", "item0")] * 9
    )
    invalid_bids = [("", "item1"), ("one", ""), (None, "item1"), ("one", None)]
    recommendations = collect_recommendations(
        fit_preference_model(make_df(spark, bids + invalid_bids, BIDS_SCHEMA), tastes=2)
    )
    assert {bidder: len(items) for bidder, items in recommendations.items()} == {
        "most": 2,
        "one": 5,
    }
    assert set(recommendations["most"]) == {"item0", "item1"}
    assert set(recommendations["one"]) <= set(catalogue[1:])


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([(1, 21), (2, 41), (3, None), (9, 5)], 61.0),
        ([(1, 20), (1, 30)], 25.0),
        ([(1, None)], None),
    ],
    ids=["a line", "one mean only", "nothing to learn from"],
)
def test_amount_model_predicts_after_save_and_load(spark, tmp_path, training, expected):
    history = make_df(
        spark,
        [(n, n, 10.0 * n) for n in (1, 2, 3)],
        "txnno bigint, custno bigint, amount double",
    )
    means = compute_customer_means(history)
    samples = messages(
        spark, *(make_transaction(custid, amount=amount) for custid, amount in training)
    )
    AmountModel.fit(decode_transactions(samples), means).save(
        spark, str(tmp_path / "model")
    )

    model = AmountModel.load(spark, str(tmp_path / "model"))
    predictions = model.predict(
        decode_transactions(messages(spark, make_transaction(3), make_transaction(9))),
        means,
    )
    assert collect_tuples(predictions, "predicted") == [(pytest.approx(expected),)]
