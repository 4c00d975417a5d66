import random
from collections import Counter

import pytest

from tests.rows import make_df, collect_tuples
from tidemill.operators.graphs import connected_components, page_rank


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain_edges = [(node, node + 1) for node in range(100, 220)]
    hub_edges = [(999, node) for node in range(300, 360)]
    edges_df = make_df(
        spark,
        [*chain_edges, *hub_edges, (2, 1), (1, 2), (1, 2), (7, 7), (8, None)],
        "a int, b int",
    )

    components = [range(100, 221), [*range(300, 360), 999], [1, 2]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert sorted(collect_tuples(connected_components(edges_df))) == sorted(expected)


def reference_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank_matches_reference_when_skewed_node_is_split(
    spark, as_if_large, iterations
):
    rng = random.Random(1)
    edges = [(0, target) for target in range(1, 90)] + [
        (rng.randrange(30), rng.randrange(40)) for _ in range(150)
    ]
    ranks_df = page_rank(make_df(spark, edges, "source int, target int"), iterations)
    assert dict(collect_tuples(ranks_df)) == pytest.approx(
        reference_page_rank(edges, iterations), rel=1e-12
    )


def test_page_rank_matches_reference_on_dag_with_dangling_node(spark):
    edges = [(1, 2), (1, 2), (1, 3), (2, 3)]
    ranks_df = page_rank(make_df(spark, edges, "source int, target int"), 9)
    assert dict(collect_tuples(ranks_df)) == pytest.approx(
        reference_page_rank(edges, 9), rel=1e-12
    )
