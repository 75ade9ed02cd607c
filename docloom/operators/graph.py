"""Connected components and PageRank over undirected edges ``(a, b)`` with integer node ids."""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from docloom.operators.joins import lookup_join
from docloom.operators.sizing import (
    hash_join_if_small,
    with_reliable_size,
    estimate_partitions,
)
from docloom.scratch import materialize
from docloom.session import run_concurrently

# Pickle the Arrow UDF below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop contracting once at most this many edges remain (under 2 MB), few enough to label in a single task.
REMAINDER_EDGES = 100_000

DAMPING = 0.85

# Approximate size of an adjacency list shard. Sharding spreads high-degree nodes across tasks to reduce skew.
NEIGHBOURS_PER_SHARD = 2048

# Number of PageRank iterations between checkpoints. Bounds both the query plan size and recomputation on failure.
CHECKPOINT_INTERVAL = 5


def assign_node_ids(rows: DataFrame) -> DataFrame:
    """Assign each row a unique ``node`` id, materializing the result to keep the ids stable."""
    return materialize(rows.withColumn("node", monotonically_increasing_id()), "nodes")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_directed_edge(source: str, target: str) -> Column:
        return struct(col(source).alias("node"), col(target).alias("neighbour"))

    return edges.select(
        inline(array(make_directed_edge("a", "b"), make_directed_edge("b", "a")))
    )


def _contract_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract the graph by relabeling each node with the minimum hash among itself and its neighbours.

    Returns the node-to-parent mapping and the contracted edges. Hashing a single 64-bit integer is a bijection,
    so it permutes the node ids without collisions.
    """
    min_hash = F.min(least(xxhash64("node"), xxhash64("neighbour")))
    parents = materialize(
        _symmetrize_edges(edges).groupBy("node").agg(min_hash.alias("parent")), "merges"
    )
    relabeled = lookup_join(edges, parents.toDF("a", "new_a"), "a")
    relabeled = lookup_join(
        relabeled, parents.toDF("b", "new_b"), "b", keys_like=edges
    ).filter(col("new_a") != col("new_b"))
    endpoints = (
        least("new_a", "new_b").alias("a"),
        greatest("new_a", "new_b").alias("b"),
    )
    return parents, materialize(relabeled.select(*endpoints).distinct(), "edges")


def _merge_components_locally(edges: pa.Table) -> pa.Table:
    """Map each node to the smallest id in its component, using union-find with path compression."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "parent": nodes[parent]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node that has a neighbour; ``component`` is an opaque label.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). The graph shrinks by a constant factor per iteration, so even a path graph takes O(log n) iterations.
    """
    levels = []
    edges = materialize(edges.filter(col("a") != col("b")), "edges")
    while not levels or edges.count() > REMAINDER_EDGES:
        parents, edges = _contract_graph(edges)
        levels.append(parents)
    final_parents = edges.groupBy().applyInArrow(
        _merge_components_locally, "node bigint, parent bigint"
    )

    def make_label(depth: int) -> Column:
        return struct(lit(depth).alias("depth"), "parent")

    components = materialize(final_parents, "merges").select(
        "node", make_label(len(levels)).alias("component")
    )
    for depth, parents in reversed(list(enumerate(levels))):
        parent_components = with_reliable_size(components, "components").toDF(
            "parent", "component"
        )
        label = coalesce("component", make_label(depth)).alias("component")
        components = lookup_join(parents, parent_components, "parent", "left").select(
            "node", label
        )
    return components


def _compute_degrees(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("node").agg(count("*").alias("degree"))


def _n_shards() -> Column:
    return ceil(col("degree") / NEIGHBOURS_PER_SHARD)


def _build_adjacency_lists(arcs: DataFrame) -> DataFrame:
    """Materialize ``(node, shard, neighbours)`` adjacency lists from distinct ``(node, neighbour)`` pairs."""
    hubs = with_reliable_size(_compute_degrees(arcs).filter(_n_shards() > 1), "hubs")
    shard = zeroifnull(pmod(xxhash64("neighbour"), _n_shards())).alias("shard")
    shards = lookup_join(arcs, hubs, "node", "left").groupBy("node", shard)
    return materialize(
        shards.agg(collect_list("neighbour").alias("neighbours")), "adjacency"
    )


def _pass_on(scores: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Propagate ``previous`` and ``score`` to the other side of the bipartite graph, advancing both one iteration."""
    score_columns = ("previous", "score")
    shard = explode(sequence(lit(0), _n_shards() - 1)).alias("shard")
    contributions = scores.select(
        "node",
        shard,
        *((col(column) / col("degree")).alias(column) for column in score_columns),
    )
    return (
        adjacency.join(
            hash_join_if_small(contributions, size_of=adjacency), ["node", "shard"]
        )
        .select(explode("neighbours").alias("node"), *score_columns)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            *(
                (1 - DAMPING + DAMPING * F.sum(column)).alias(column)
                for column in score_columns
            ),
        )
    )


def page_rank(edges: DataFrame, iterations: int) -> DataFrame:
    """Run PageRank on a bipartite graph for a fixed number of iterations and return ``(node, degree, score)``.

    Scores start at 1. No node may appear in both ``a`` and ``b``, so each side's scores depend only on the other's.
    Each pass propagates two consecutive iterations in one direction, traversing every edge once instead of twice.
    """
    edges = materialize(edges.distinct(), "edges")
    arcs = [
        edges.select(*endpoints).toDF("node", "neighbour")
        for endpoints in (("a", "b"), ("b", "a"))
    ]
    adjacency_lists = run_concurrently(
        edges.sparkSession, *(partial(_build_adjacency_lists, side) for side in arcs)
    )
    cached_adjacency = [
        side.repartition(estimate_partitions(side), "node", "shard").persist()
        for side in adjacency_lists
    ]
    try:
        initial_score = lit(1.0)
        scores = _compute_degrees(arcs[0]).withColumns(
            {"previous": initial_score, "score": initial_score}
        )
        for iteration in range(iterations):
            scores = _pass_on(scores, cached_adjacency[iteration % 2])
            if iteration == 0:
                scores = scores.withColumn("previous", initial_score)
            if (iterations - 1 - iteration) % CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores, "scores")
        next_scores = _pass_on(scores, cached_adjacency[iterations % 2])
        other_side_scores = next_scores.select(
            "node",
            "degree",
            (col("previous") if iterations else initial_score).alias("score"),
        )
        return scores.drop("previous").union(materialize(other_side_scores, "scores"))
    finally:
        for side in cached_adjacency:
            side.unpersist()
