import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rows import row_multiset, make_df
from tidemill.operators.scans import OrderedRows

PARTITION_STRATEGIES = {
    "one range": lambda df: OrderedRows.in_ranges(df, ["key"], ["place"], ranges=1),
    "many ranges": lambda df: OrderedRows.in_ranges(df, ["key"], ["place"], ranges=23),
    "blocks": lambda df: OrderedRows.in_blocks(
        df, ["key"], ["place"], F.floor(F.col("place") / 7)
    ),
}


@pytest.mark.parametrize("cut", PARTITION_STRATEGIES)
def test_scans_match_per_key_window_functions(spark, cut):
    rng = random.Random(3)
    # `mark` is sparse, so most partitions hold only nulls and must propagate values from adjacent partitions.
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(40)]),
            position,
            rng.randint(-3, 9),
            position if rng.random() < 0.06 else None,
        )
        for position in range(300)
    ]
    df = make_df(spark, rows, "key int, place int, amount int, mark int")
    mark = F.col("mark")
    scanned = PARTITION_STRATEGIES[cut](df).scan(
        running={"so_far": F.col("amount")}, previous={"a": mark}, following={"b": mark}
    )

    key_window = Window.partitionBy("key").orderBy("place")
    expected_df = df.select(
        "*",
        F.sum("amount").over(key_window),
        F.last(mark, ignorenulls=True).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first(mark, ignorenulls=True).over(
            key_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert row_multiset(scanned.rows) == row_multiset(expected_df)


def test_single_key_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(4000).select(F.lit("only").alias("key"), "id")
    numbered_df = (
        OrderedRows.in_ranges(df, ["key"], ["id"], ranges=40)
        .scan(running={"n": F.lit(1)})
        .rows
    )
    assert numbered_df.filter("n <> id + 1").isEmpty()
    partition_sizes = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("n").alias("rows")
    )
    assert partition_sizes.agg(F.max("rows")).first()[0] < 400
