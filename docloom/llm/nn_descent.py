"""Find near-duplicate vectors by refining a nearest-neighbour graph (NN-descent; Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbours so far. Each round compares the members of every neighbourhood
pairwise, so a neighbour's neighbours become candidates. Random-hyperplane LSH buckets (cells) initialize the lists
and add new candidates in every round. A link is an edge whose cosine similarity meets the threshold. A list that
fills up with links doubles in capacity, so no discovered link is dropped. Iteration continues until an audit against
brute-force ground truth reaches the target recall.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from docloom.llm.batches import find_run_starts
from docloom.llm.components import find_connected_components
from docloom.llm.corpus import materialize_and_clean_up
from docloom.operators.joins import lookup_join
from docloom.operators.sizing import repartition_small_input, repartition_by_keys
from docloom.scratch import materialize

log = logging.getLogger(__name__)

# Maximum average number of vectors per LSH cell, and the number of LSH tables in the first and in later rounds.
CELL_VECTORS = 128
FIRST_PARTITIONS, LATER_PARTITIONS = 8, 4

# Larger cells are split into blocks of about this size. A task compares two blocks at a time.
BLOCK_VECTORS = 512

# The audit sample grows by at most AUDIT_STEP vectors at a time, until AUDIT_LINKED of them have a true link.
AUDIT_LINKED, AUDIT_STEP = 100, 8192

EDGE_SCHEMA = "node bigint, neighbour bigint, cosine double"


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into a float64 matrix. They are scaled first so that squaring cannot overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _runs(batch: pa.RecordBatch, column: str) -> list[pa.RecordBatch]:
    return [
        batch[start:end]
        for start, end in pairwise(
            [*find_run_starts(batch[column].to_numpy()), len(batch)]
        )
    ]


def _iter_comparable_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of at most ``BLOCK_VECTORS`` rows that share a ``space`` (label and vector length)."""
    for run in (
        run for batch in batches for run in _runs(batch.sort_by("space"), "space")
    ):
        yield from (
            run[start : start + BLOCK_VECTORS]
            for start in range(0, len(run), BLOCK_VECTORS)
        )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield a list of complete tiles per sorted batch, buffering the last tile because it may span batches."""
    pending_tiles = []
    for batch in batches:
        *complete_tiles, last_tile = _runs(
            pa.concat_batches([*pending_tiles, batch]), "tile"
        )
        pending_tiles = [last_tile]
        yield complete_tiles
    yield pending_tiles


@dataclass(frozen=True)
class LocalJoin:
    """Generates candidate edges by comparing the vectors within each tile.

    A vector's candidates are its links and its nearest neighbours whose similarity exceeds its ``floor``.
    """

    threshold: float
    list_size: int

    def _proposals(self, tile: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        nodes, sides, floors = (
            tile[name].to_numpy() for name in ("node", "side", "floor")
        )
        unit_vectors = _normalize_vectors(tile["embedding"])
        cosines = unit_vectors @ unit_vectors.T
        # In a two-block tile, only cross-block pairs are new. Side 0 marks a single-block tile.
        cosines[
            (sides[:, None] == sides) if sides[0] else np.diag_indices(len(nodes))
        ] = -np.inf
        top_k_cutoffs = np.sort(cosines, axis=1)[:, -min(self.list_size, len(nodes))]
        is_top_k = (cosines >= top_k_cutoffs[:, None]) & (cosines > floors[:, None])
        rows, columns = np.nonzero(is_top_k | (cosines >= self.threshold))
        return nodes[rows], nodes[columns], cosines[rows, columns]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in filter(None, _iter_complete_tiles(batches)):
            columns = map(np.concatenate, zip(*map(self._proposals, tiles)))
            yield pa.record_batch(list(columns), ["node", "neighbour", "cosine"])


def _points(rows: DataFrame) -> DataFrame:
    """Deduplicate usable rows into one materialized ``node`` per label and vector, with the row count as ``weight``.

    Node ids are derived from the data, so all random choices are reproducible on any cluster.
    """
    grouped_rows = rows.filter("usable").groupBy("label", "embedding")
    points = grouped_rows.agg(count("*").alias("weight"), F.min("vec_id").alias("rank"))
    hash_prefix = shiftleft(xxhash64("label", "embedding"), 8)
    node_id = hash_prefix + row_number().over(
        Window.partitionBy(hash_prefix).orderBy("label", "embedding")
    )
    space_id = xxhash64("label", size("embedding"))
    points = materialize(
        points.withColumns({"node": node_id, "space": space_id}), "points"
    )
    depth = greatest(ceil(log2(count("*") / CELL_VECTORS)), lit(0))
    depths = materialize(points.groupBy("space").agg(depth.alias("depth")), "depths")
    return materialize(lookup_join(points, depths, "space"), "points")


def _assign_lsh_cells(points: DataFrame, seed: int, n_hash_tables: int) -> DataFrame:
    """Return ``(cell, node)`` rows, hashing each vector with ``depth`` random hyperplanes per LSH table."""

    def compute_hash_codes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_comparable_blocks(batches):
            unit_vectors = _normalize_vectors(block["embedding"])
            depth = block["depth"][0].as_py()
            hyperplanes = np.random.default_rng(seed).normal(
                size=(n_hash_tables, unit_vectors.shape[1], depth)
            )
            codes = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(depth))
            yield block.select(["space", "node"]).append_column(
                "codes", pa.array(list(codes.T.copy()))
            )

    hashed = repartition_small_input(
        points.select("space", "node", "depth", "embedding")
    )
    hashed = hashed.mapInArrow(
        compute_hash_codes, "space bigint, node bigint, codes array<bigint>"
    ).select("*", posexplode("codes"))
    cell = xxhash64("space", "pos", "col").alias("cell")
    return hashed.select(
        cell, "node", lit(False).alias("is_neighbourhood"), lit(True).alias("is_new")
    )


def _build_neighbourhoods(graph: DataFrame) -> DataFrame:
    """Return ``(cell, node)`` rows that group each vector with its forward and reverse neighbours.

    Linked vectors share most of their neighbours, so their neighbourhoods are merged into the cell of their
    ``anchor``, the smallest node id among them. A group of near-duplicates is then compared once, not once per member.
    """

    def make_entry(cell: Column, node_col: str) -> Column:
        return struct(cell.alias("cell"), col(node_col).alias("node"))

    cells = (col("anchor"), when(~col("is_link"), col("neighbour")))
    entries = inline(
        array(
            *(
                make_entry(cell, node_col)
                for cell in cells
                for node_col in ("node", "neighbour")
            )
        )
    )
    members = (
        graph.select("is_new", entries)
        .filter(col("cell").isNotNull())
        .groupBy("cell", "node")
    )
    return members.agg(
        lit(True).alias("is_neighbourhood"), bool_or("is_new").alias("is_new")
    )


def _build_tiles(cells: DataFrame) -> DataFrame:
    """Return ``(tile, side, node)`` for cells with a new member. Only neighbourhood cells get cross-block tiles."""
    cells = materialize(cells, "cells")
    cell_sizes = cells.groupBy("cell").agg(
        count("*").alias("size"), bool_or("is_new").alias("has_news")
    )
    cell_sizes = cell_sizes.filter(col("has_news") & (col("size") > 1))
    block_counts = cell_sizes.select(
        "cell", ceil(col("size") / BLOCK_VECTORS).alias("n_blocks")
    )
    members = lookup_join(cells, materialize(block_counts, "blocks"), "cell")
    block = pmod(xxhash64("cell", "node"), col("n_blocks"))
    other_block = col("other")
    other_blocks = when(
        col("is_neighbourhood"), sequence(lit(0), col("n_blocks") - 1)
    ).otherwise(array(block))
    tile = xxhash64("cell", least(block, other_block), greatest(block, other_block))
    return members.withColumn("other", explode(other_blocks)).select(
        tile.alias("tile"), (block - other_block).alias("side"), "node"
    )


def _refine_graph(
    graph: DataFrame, candidate_edges: DataFrame, join: LocalJoin
) -> DataFrame:
    """Merge candidate edges into the graph, keeping each vector's nearest neighbours.

    A neighbour list's capacity doubles until it exceeds the vector's link count.
    """
    existing_edges = graph.select(*candidate_edges.columns, lit(False).alias("is_new"))
    edges = existing_edges.union(
        candidate_edges.withColumn("is_new", lit(True))
    ).groupBy("node", "neighbour")
    edges = edges.agg(
        F.max("cosine").alias("cosine"), bool_and("is_new").alias("is_new")
    )
    rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "neighbour")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_link = col("cosine") >= join.threshold
    n_doublings = greatest(
        ceil(log2((count_if(is_link).over(full_window) + 1) / join.list_size)), lit(0)
    )
    ranked = edges.withColumns(
        {
            "is_link": is_link,
            "anchor": least(
                "node", F.min(when(is_link, col("neighbour"))).over(full_window)
            ),
            "room": join.list_size * F.pow(2, n_doublings)
            - row_number().over(rank_window),
        }
    )
    return (
        ranked.filter(col("room") >= 0)
        .withColumn("fills_list", col("room") == 0)
        .drop("room")
    )


def _round(
    points: DataFrame, graph: DataFrame | None, number: int, join: LocalJoin
) -> DataFrame:
    cells = _assign_lsh_cells(
        points, number, LATER_PARTITIONS if number else FIRST_PARTITIONS
    )
    if graph is None:
        graph = points.sparkSession.range(0).select(
            *(lit(0).alias(name) for name in ("node", "neighbour", "cosine"))
        )
        floors = graph
    else:
        cells = cells.union(_build_neighbourhoods(graph))
        floors = graph.filter("fills_list")
    cosine_floor = coalesce("cosine", lit(-2.0)).alias("floor")
    vectors = materialize(
        points.join(floors, "node", "left").select("node", "embedding", cosine_floor),
        "vectors",
    )
    tiles = repartition_by_keys(
        lookup_join(_build_tiles(cells), vectors, "node"), "tile"
    ).sortWithinPartitions("tile", "node")
    return _refine_graph(
        graph, tiles.mapInArrow(lambda batches: join(batches), EDGE_SCHEMA), join
    )


def _count_true_links(
    vectors: DataFrame, sample: pa.Table, threshold: float
) -> list[Row]:
    """Count links by brute force, returning ``(node, n_true)`` for each node in ``sample`` that has any."""
    sample = sample.sort_by("space").combine_chunks()
    runs = (run for batch in sample.to_batches() for run in _runs(batch, "space"))
    sample_by_space = {
        run["space"][0].as_py(): (
            run["node"].to_numpy(),
            _normalize_vectors(run["embedding"]),
        )
        for run in runs
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_comparable_blocks(batches):
            if (space_id := block["space"][0].as_py()) in sample_by_space:
                nodes, unit_vectors = sample_by_space[space_id]
                is_other_node = nodes[:, None] != block["node"].to_numpy()
                is_link = is_other_node & (
                    unit_vectors @ _normalize_vectors(block["embedding"]).T >= threshold
                )
                yield pa.record_batch(
                    {"node": nodes, "n_true": is_link.sum(axis=1)}
                ).filter(is_link.any(axis=1))

    counts = repartition_small_input(vectors).mapInArrow(
        count_links, "node bigint, n_true bigint"
    )
    return counts.groupBy("node").agg(F.sum("n_true").alias("n_true")).collect()


def _sample_ground_truth(
    points: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Return materialized ``(node, n_true)`` rows for a sample of linked nodes.

    Sampling continues until ``AUDIT_LINKED`` nodes have links, or all nodes have been sampled.
    """
    vectors = points.select(
        "space", "node", "embedding", xxhash64("node").alias("draw")
    )
    unsampled = vectors
    sample_size = audit_size
    link_counts = []
    while len(link_counts) < AUDIT_LINKED and len(
        sample := unsampled.orderBy("draw").limit(sample_size).toArrow()
    ):
        link_counts += _count_true_links(vectors, sample, threshold)
        unsampled = vectors.filter(col("draw") > max(sample["draw"].to_pylist()))
        sample_size = min(4 * sample_size, AUDIT_STEP)
    return materialize(
        points.sparkSession.createDataFrame(link_counts, "node bigint, n_true bigint"),
        "audit",
    )


def _evaluate_recall(
    graph: DataFrame, ground_truth: DataFrame
) -> tuple[float | None, float]:
    """Return recall on the audited nodes, and the fraction of all linked nodes already linked before the last round.

    Recall is the minimum of per-link and per-node recall, so large groups cannot mask missed pairs. The second
    value also indicates missed links outside the audit sample. Recall is None if there are no true links.
    """
    links_by_node = graph.filter("is_link").groupBy("node")
    link_counts = links_by_node.agg(
        count("*").alias("n_found"), bool_and("is_new").alias("is_new")
    ).join(ground_truth, "node", "full")
    hits = when(col("n_true").isNotNull(), least(zeroifnull("n_found"), "n_true"))
    metrics = (
        F.sum(hits) / F.sum("n_true"),
        avg(hits / col("n_true")),
        avg((~col("is_new")).cast("int")),
    )
    link_recall, node_recall, already_linked_share = link_counts.agg(*metrics).first()
    return None if link_recall is None else min(link_recall, node_recall), (
        1.0 if already_linked_share is None else already_linked_share
    )


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    n_neighbours: int = 6,
    target_recall: float = 0.98,
    audit_size: int = 1024,
    most_rounds: int = 30,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept, audited_recall)`` for each ``(vec_id, embedding, label)`` row.

    Rows with the same label are linked if they are found to have a cosine similarity of at least ``threshold``, in
    double precision. ``n_links`` counts a row's direct links, ``component_id`` is the smallest id in its connected
    component, and ``kept`` marks the row with that id.

    ``audited_recall`` is measured by comparing ``audit_size`` vectors against all others, extending the sample until
    ``AUDIT_LINKED`` of them have links. If fewer vectors than that have links, the audit compares all pairs. The recall
    is null if no two distinct vectors are linked. Otherwise it is at least ``target_recall``, unless the ``most_rounds``
    limit is reached first, which logs a warning.

    Identical vectors are deduplicated into one node, but distinct vectors that are all linked need an edge per pair.

    A row has no links if its label is null, or if its vector is null, empty, zero, or contains a null or non-finite
    value. Vectors of different lengths are never linked. Each row counts as a separate vector, so duplicate rows are
    linked to each other. ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and empty input gives an empty result.
    """
    spark = vectors.sparkSession
    join = LocalJoin(threshold, n_neighbours)
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_usable = coalesce(
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0),
        lit(False),
    )
    rows = vectors.select("vec_id", "label", "embedding", is_usable.alias("usable"))

    def run_nn_descent() -> DataFrame:
        points = _points(rows)
        ground_truth = _sample_ground_truth(points, threshold, audit_size)
        graph = materialize_and_clean_up(
            spark, "graph", lambda: _round(points, None, 0, join)
        )
        for round_number in range(1, most_rounds + 1):
            graph = materialize_and_clean_up(
                spark, "graph", lambda: _round(points, graph, round_number, join)
            )
            recall, already_linked_share = _evaluate_recall(graph, ground_truth)
            if recall is None or min(recall, already_linked_share) >= target_recall:
                break
        else:
            log.warning("recall is %.3f after %d rounds", recall, most_rounds)

        endpoints = (
            least("node", "neighbour").alias("a"),
            greatest("node", "neighbour").alias("b"),
        )
        links = materialize(
            graph.filter("is_link").select(*endpoints).distinct(), "links"
        )
        directed_links = lookup_join(
            links.union(links.select("b", "a")),
            points.select(col("node").alias("b"), "weight"),
            "b",
        )
        link_counts = directed_links.groupBy(col("a").alias("node")).agg(
            F.sum("weight").alias("n_linked")
        )
        components = find_connected_components(
            links, points.select("node", "rank")
        ).join(link_counts, "node")
        results = lookup_join(
            rows,
            points.join(components, "node", "left"),
            ["label", "embedding"],
            "left",
        )
        component_id = coalesce("least", "rank", "vec_id")
        return results.select(
            "vec_id",
            (zeroifnull("n_linked") + zeroifnull(col("weight") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
            lit(recall).cast("double").alias("audited_recall"),
        )

    return materialize_and_clean_up(spark, "similar-vectors", run_nn_descent)
