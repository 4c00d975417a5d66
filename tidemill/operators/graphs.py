"""Connected components and PageRank over edge tables."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import LookupTable, fits_broadcast
from tidemill.operators.merging import sum_by_key
from tidemill.session import rows_per_task
from tidemill.storage import cut_lineage, materialize_as_parquet

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of the edges ``a, b`` with its ``component`` (smallest node) and its ``size``.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours, then drops
    the resulting self-loops. The graph shrinks by a constant fraction per iteration regardless of topology, so
    even a long chain takes a logarithmic number of iterations (Bögeholz et al., "In-database connected
    component analysis", 2020).
    """
    edges = cut_lineage(_canonicalize_edges(edges))
    members = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = members.withColumn("root", F.col("node"))
    for seed in count():
        if edges.isEmpty():
            break
        merges = LookupTable(_choose_merges(edges, seed), "_from")
        members = _apply_merges(members, "root", merges)
        # Materialize as a table: a checkpoint would keep the joins' size estimate and cube it in every iteration.
        edges = materialize_as_parquet(
            _canonicalize_edges(
                _apply_merges(_apply_merges(edges, "a", merges), "b", merges)
            ),
            "edges",
        )

    members = cut_lineage(members)
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return LookupTable(components, "root").join(members).drop("root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration ranks by node id, which contracts a star centered on its smallest node in one step.
    ranks = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in "ab"
    }
    ranked = (
        F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("_from"), F.least(*ranked).alias("offer")
    )
    merges = candidates.groupBy("_from").agg(F.min("offer")["node"].alias("_to"))
    return merges.filter(F.col("_from") != F.col("_to"))


def _apply_merges(df: DataFrame, column: str, merges: LookupTable) -> DataFrame:
    joined = merges.join(df.withColumn("_from", F.col(column)), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in the directed edges ``source, target``.

    Duplicate edges add weight. In each iteration, the teleport mass and the mass of dangling nodes are
    redistributed uniformly over all nodes, so the scores sum to 1.

    That mass is held in a virtual *teleport node* with a null id, whose transition probabilities are the
    average over all nodes. The result matches standard power iteration, but each iteration needs only one
    join and one grouped sum, with no global aggregation.
    """
    edge_counts = cut_lineage(
        edges.dropna().groupBy("source", "target").agg(F.count("*").alias("moves"))
    )
    nodes = LookupTable(_nodes_with_out_degree(edge_counts), "node")
    node_count = max(nodes.rows.count(), 1)
    teleport_buckets = node_count // rows_per_task(edges.sparkSession) + 1
    transitions = materialize_as_parquet(
        _build_transition_edges(
            edge_counts, nodes, node_count, teleport_buckets, damping
        ),
        "links",
    )
    if fits_broadcast(transitions):
        transitions = F.broadcast(transitions)

    teleport_node = F.lit(None).cast(edge_counts.schema["source"].dataType)
    masses = edges.sparkSession.range(1).select(
        teleport_node.alias("node"),
        F.lit(teleport_buckets).alias("slices"),
        F.lit(1.0).alias("mass"),
    )
    for iteration in range(1, iterations + 1):
        replicated = masses.selectExpr(
            "node", "explode(sequence(0, slices - 1)) AS copy", "mass"
        )
        contributions = replicated.join(
            transitions, F.expr("node <=> source AND copy = slice")
        )
        masses = sum_by_key(
            contributions.selectExpr(
                "target AS node", "slices", "mass * share AS mass"
            ),
            ["node", "slices"],
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            masses = cut_lineage(masses)

    teleport_share = (
        masses.filter(F.col("node").isNull()).agg(F.sum("mass")).scalar() / node_count
    )
    return nodes.rows.join(masses, "node", "left").select(
        "node", (F.zeroifnull("mass") + teleport_share).alias("score")
    )


def _nodes_with_out_degree(edge_counts: DataFrame) -> DataFrame:
    outgoing = edge_counts.select(F.col("source").alias("node"), "moves")
    endpoints = outgoing.union(edge_counts.select("target", F.lit(None)))
    salt_buckets = (
        F.floor(F.count("moves") / rows_per_task(edge_counts.sparkSession)) + 1
    )
    return endpoints.groupBy("node").agg(
        F.sum("moves").alias("exits"), salt_buckets.alias("slices")
    )


def _build_transition_edges(
    edge_counts: DataFrame,
    nodes: LookupTable,
    node_count: int,
    teleport_buckets: int,
    damping: float,
) -> DataFrame:
    """Return the transition probability (``share``) of each ``source, target`` pair, including the teleport node.

    Edges of high-degree nodes are salted to spread them across tasks. ``slice`` is the edge's salt, and
    ``slices`` is the target's salt bucket count: how many copies of its mass the next iteration needs.
    """
    edge_transitions = nodes.join(
        edge_counts.withColumnRenamed("source", "node")
    ).select(
        "node",
        "slices",
        "target",
        (damping * F.col("moves") / F.col("exits")).alias("share"),
    )
    teleport_prob = F.when(F.col("exits").isNull(), 1.0).otherwise(1 - damping)
    node_transitions = edge_transitions.union(
        nodes.rows.select("node", "slices", F.lit(None), teleport_prob)
    )
    averages = node_transitions.groupBy("target").agg(
        (F.sum("share") / node_count).alias("share")
    )
    all_transitions = node_transitions.union(
        averages.select(F.lit(None), F.lit(teleport_buckets), "target", "share")
    )

    salted = all_transitions.selectExpr(
        "node AS source",
        "pmod(xxhash64(target), slices) AS slice",
        "target AS node",
        "share",
    )
    return (
        nodes.join(salted, "left")
        .fillna(teleport_buckets, "slices")
        .withColumnRenamed("node", "target")
        .drop("exits")
    )
