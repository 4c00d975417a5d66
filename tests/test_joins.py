import random

import pytest
from pyspark.sql import functions as F

from tests.rows import row_multiset, make_df
from tidemill.operators.joins import LookupTable, fits_broadcast
from tidemill.session import BROADCAST_BYTES_CONF, session_settings


def make_skewed_df(spark, num_rows, value_column, seed):
    """Build a DataFrame where a third of the rows are identical and the rest have random, nullable keys."""
    rng = random.Random(seed)
    random_rows = [
        (rng.choice([None, *range(seed, seed + 12)]), rng.randrange(5))
        for _ in range(2 * num_rows // 3)
    ]
    return make_df(
        spark,
        [(3, 0)] * (num_rows // 3) + random_rows,
        f"key bigint, {value_column} bigint",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", [0, 1500, 10**6], ids=["both large", "few facts", "small table"]
)
def test_every_join_strategy_matches_plain_join(spark, as_if_large, how, limit):
    facts_df = make_skewed_df(spark, 30, "fact", 0)
    lookup_df = make_skewed_df(spark, 360, "stored", 2)
    with session_settings(spark, {BROADCAST_BYTES_CONF: limit}):
        joined_df = LookupTable(lookup_df, "key").join(facts_df, how)
        expected_df = facts_df.join(lookup_df, "key", how)
        assert joined_df.columns == expected_df.columns
        assert row_multiset(joined_df) == row_multiset(expected_df)


@pytest.mark.parametrize(("facts", "stored"), [(4000, 1), (1, 4000), (70, 70)])
def test_hot_key_with_duplicate_rows_is_spread_across_partitions(
    spark, as_if_large, facts, stored
):
    lookup = LookupTable(
        make_df(spark, [(1, 2)] * stored, "key int, stored int"), "key"
    )
    joined_df = lookup.join(make_df(spark, [(1, 3)] * facts, "key int, fact int"))
    partition_sizes = row_multiset(joined_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == facts * stored
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()


def test_fits_broadcast_accounts_for_string_and_array_lengths(spark):
    with session_settings(spark, {BROADCAST_BYTES_CONF: 1000}):
        assert fits_broadcast(make_df(spark, [("x" * 100,), (None,)], "text string"))
        assert not fits_broadcast(make_df(spark, [("x" * 1000,)], "text string"))
        assert not fits_broadcast(
            make_df(spark, [([0.0] * 125,), (None,)], "numbers array<double>")
        )


def test_lookup_table_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="join type"):
        LookupTable(spark.range(1), "id").join(spark.range(1), "full")
