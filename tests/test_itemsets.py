import random
from collections import Counter
from itertools import combinations

import pytest

from tests.rows import make_df, collect_tuples
from tidemill.operators.itemsets import find_frequent_itemsets


@pytest.mark.parametrize("max_size", [2, 4])
def test_frequent_itemsets_match_brute_force_counts(spark, monkeypatch, max_size):
    monkeypatch.setattr("tidemill.operators.itemsets._LONG_BASKET", 4)
    rng = random.Random(2)
    baskets = [rng.choices("aaabbcdefghij", k=rng.randint(0, 7)) for _ in range(120)]
    baskets += [None, list("abcdefghijklmnopqrstuvwxyz")]
    non_empty_baskets = [sorted(set(basket)) for basket in baskets if basket]
    counts = Counter(
        itemset
        for basket in non_empty_baskets
        for size in range(2, max_size + 1)
        for itemset in combinations(basket, size)
    )
    expected = {
        items: (n, n / len(non_empty_baskets))
        for items, n in counts.items()
        if n * 25 >= len(non_empty_baskets)
    }

    baskets_df = make_df(
        spark, [(basket,) for basket in baskets], "items array<string>"
    )
    actual = collect_tuples(
        find_frequent_itemsets(
            baskets_df, baskets_df["items"], max_size=max_size, one_in=25
        )
    )
    assert {tuple(items): (n, support) for items, n, support in actual} == expected
    assert len(actual) == len(expected)
    assert max(map(len, expected)) == max_size
