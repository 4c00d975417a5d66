"""Exact, level-wise frequent itemset mining."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import LookupTable
from tidemill.operators.merging import sum_by_key
from tidemill.session import target_parallelism
from tidemill.storage import cut_lineage

_LONG_BASKET = 128


def find_frequent_itemsets(
    rows: DataFrame,
    items: Column,
    *,
    max_size: int = 3,
    min_baskets: int = 3,
    one_in: int = 500,
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` in at least ``min_baskets`` baskets, with support >= ``1 / one_in``.

    Each row with a non-empty ``items`` array is a basket. The result has each itemset's sorted ``items``,
    the number of ``baskets`` that contain it, and their fraction of all baskets as ``support``.

    Duplicate rows are processed once. No itemset is more frequent than its subsets (the Apriori property), so
    infrequent items are dropped first, and an itemset is only extended with items that form a frequent pair with
    each of its members. Candidates are aggregated map-side; only counts are shuffled.
    """
    deduplicated = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    item_arrays = deduplicated.select(F.array_distinct(items).alias("items"), "copies")
    baskets = cut_lineage(
        item_arrays.withColumn("basket", F.monotonically_increasing_id())
    ).filter("size(items) > 0")
    total_baskets = baskets.agg(F.sum("copies")).first()[0] or 0
    min_count = max(min_baskets, -(-total_baskets // one_in))

    def count_frequent(candidates: DataFrame, itemset_cols: list[str]) -> DataFrame:
        extended = candidates.select(
            *itemset_cols[:-1], F.explode("rest").alias(itemset_cols[-1]), "copies"
        )
        itemset_counts = extended.groupBy(*itemset_cols).agg(
            F.sum("copies").alias("baskets")
        )
        return itemset_counts.filter(F.col("baskets") >= min_count)

    item_cols = [f"item_{i}" for i in range(max_size)]
    candidates = _seed_candidates(
        _drop_infrequent_items(baskets, min_count), item_cols[0]
    )
    pairs = cut_lineage(count_frequent(candidates, item_cols[:2]))
    itemset_dfs = [pairs.select(F.array(*item_cols[:2]).alias("items"), "baskets")]

    if max_size > 2:
        # Frequent pairs per item are bounded by one_in times the mean basket size, regardless of the basket count.
        adjacency = pairs.groupBy(F.col(item_cols[0]).alias("item")).agg(
            F.collect_list(item_cols[1]).alias("partners")
        )
        pair_lookup = LookupTable(
            adjacency.withColumn("partners", F.sort_array("partners")), "item"
        )
        candidates = _prune_by_frequent_pairs(candidates, item_cols[0], pair_lookup)
        for size in range(3, max_size + 1):
            item_col = item_cols[size - 2]
            candidates = _prune_by_frequent_pairs(
                _extend_candidates(candidates, item_col), item_col, pair_lookup
            )
            itemset_dfs.append(
                count_frequent(candidates, item_cols[:size]).select(
                    F.array(*item_cols[:size]), "baskets"
                )
            )

    return reduce(DataFrame.union, itemset_dfs).withColumn(
        "support", F.col("baskets") / max(total_baskets, 1)
    )


def _drop_infrequent_items(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return each distinct basket of frequent items as a sorted array ``rest``, with its count in ``copies``."""
    exploded = baskets.select("basket", "copies", F.explode("items").alias("item"))
    frequent_items = (
        sum_by_key(exploded.drop("basket"), ["item"])
        .filter(F.col("copies") >= min_count)
        .select("item")
    )
    filtered = LookupTable(frequent_items, "item").join(exploded, "left_semi")
    pruned_baskets = filtered.groupBy("basket", "copies").agg(
        F.sort_array(F.collect_list("item")).alias("rest")
    )
    return cut_lineage(
        sum_by_key(
            pruned_baskets.drop("basket").filter(F.array_size("rest") > 1), ["rest"]
        )
    )


def _seed_candidates(baskets: DataFrame, item_col: str) -> DataFrame:
    """Generate single-item candidates, repartitioning those from long baskets by first item to avoid skew."""
    is_long = F.array_size("rest") > _LONG_BASKET
    repartitioned = _extend_candidates(baskets.filter(is_long), item_col).repartition(
        target_parallelism(baskets.sparkSession), item_col, "rest"
    )
    return _extend_candidates(baskets.filter(~is_long), item_col).union(repartitioned)


def _extend_candidates(candidates: DataFrame, item_col: str) -> DataFrame:
    """Explode ``rest`` into ``item_col``, keeping only the subsequent items in ``rest``."""
    exploded = candidates.select("*", F.posexplode("rest").alias("place", item_col))
    return exploded.withColumn(
        "rest", F.slice("rest", F.col("place") + 2, F.array_size("rest"))
    ).drop("place")


def _prune_by_frequent_pairs(
    candidates: DataFrame, item_col: str, pair_lookup: LookupTable
) -> DataFrame:
    matched = pair_lookup.join(candidates.withColumn("item", F.col(item_col)))
    return matched.withColumn("rest", F.array_intersect("partners", "rest")).drop(
        "item", "partners"
    )
