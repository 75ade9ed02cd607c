"""Find connected components of near-duplicate documents by the Jaccard similarity of their word shingles.

The similarity join is exact, with no false negatives:

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes are partitioned into cells so that every similar pair shares a cell, avoiding an all-pairs comparison.
3. Cells are packed or split into tiles of bounded size. In each tile, a count-vector R-tree (``rtree``) generates
   and verifies candidate pairs. It emits a spanning forest rather than all pairs.
4. Consecutive tiles of a split cell overlap, which connects a large near-duplicate cluster in linear time. Only
   nodes left outside the cell's largest component are then compared against the whole cell.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from docloom.llm.batches import (
    compute_histogram,
    lengths_to_offsets,
    find_run_starts,
    small_batches,
    sum_segments,
    with_text_columns,
)
from docloom.llm.components import find_connected_components
from docloom.llm.corpus import (
    filter_kept_rows,
    row_key,
    materialize_and_clean_up,
    text_or_empty,
)
from docloom.llm.rtree import find_spanning_edges
from docloom.llm.words import Words, hash_ngrams
from docloom.operators.graph import assign_node_ids
from docloom.operators.joins import lookup_join
from docloom.operators.sizing import (
    broadcast_if_small,
    estimate_size_bytes,
    get_shuffle_partitions,
    repartition_small_input,
)
from docloom.scratch import materialize

# Shingles per block of a cell, and the fixed overhead per node, also in shingles. A tile holds two blocks.
BLOCK_SHINGLES = 200_000
NODE_SHINGLES = 100

# The shingle frequency sketch has one counter per BYTES_PER_COUNTER stored bytes, clamped to these bounds.
BYTES_PER_COUNTER = 64
LEAST_COUNTERS, MOST_COUNTERS = 1 << 16, 1 << 22

# Each set's prefix of rare shingles is extended by this fraction, so that as many shared shingles can be pruned.
MARGIN = Fraction(1, 3)

# A shingle is common if its counter exceeds the mean by this much. Common shingles are excluded from the
# per-shingle node count, so a hot key cannot overload a single task.
COMMON_EXCESS = 200


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if their sets of ``n_words``-word shingles have a Jaccard index of at least ``threshold``."""

    n_words: int
    threshold: Fraction

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.of(texts)
        hashes = words.hashes()[words.indices]
        shingles = hash_ngrams(hashes, self.n_words)
        shingle_sets = []
        for start, length in zip(words.offsets.tolist(), words.lengths.tolist()):
            if length < self.n_words:
                shingle_sets.append(hash_ngrams(hashes[start : start + length], length))
            else:
                doc_shingles = np.sort(
                    shingles[start : start + length - self.n_words + 1]
                )
                shingle_sets.append(doc_shingles[find_run_starts(doc_shingles)])
        return shingle_sets

    def _margin(self, size: int) -> int:
        return math.floor((1 - self.threshold) * size * MARGIN)

    def n_spare(self, size: int) -> int:
        """Return how many shingles can safely be pruned from a set's ``rarest`` prefix.

        The prefix shares more than this many shingles with the prefix of any similar set, however small.
        """
        return self._margin(math.ceil(self.threshold * size))

    def rarest(self, shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return a set's rarest shingles for prefix filtering: more than a similar set can lack, plus a margin.

        Any ordering that is consistent across sets is correct, so sketch errors only affect performance.
        """
        prefix_length = (
            len(shingles)
            - math.ceil(self.threshold * len(shingles))
            + 1
            + self._margin(len(shingles))
        )
        sort_keys = frequencies[shingles % np.uint64(len(frequencies))].astype(
            np.int64
        ) << 32 | np.arange(len(shingles))
        return shingles[np.sort(sort_keys)[:prefix_length] & 0xFFFFFFFF].view(np.int64)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        shingle_sets = self.sets_of(tile["text"].combine_chunks())
        nodes = tile["node"].to_numpy()
        tokens = np.concatenate(shingle_sets)
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        edges = find_spanning_edges(
            tokens,
            offsets,
            tile["asks"].to_numpy(),
            tile["label"].to_numpy(),
            self.threshold,
        )
        a, b = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})


def _compute_signatures(rows: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Materialize ``rows`` with a ``node`` id, replacing the text with its set's size, ``digest`` and ``rarest``.

    The last ``n_common`` shingles of the ``rarest`` prefix are still frequent enough to count as common.
    """
    n_counters = min(
        max(estimate_size_bytes(rows) // BYTES_PER_COUNTER, LEAST_COUNTERS),
        MOST_COUNTERS,
    )

    def get_counter_indices(texts: pa.Array) -> np.ndarray:
        return (np.concatenate(similarity.sets_of(texts)) % np.uint64(n_counters)).view(
            np.int64
        )

    counts = compute_histogram(rows, "text", get_counter_indices, n_counters)
    counts = counts.clip(max=2**31 - 1, out=counts).astype(np.int32)
    broadcast_counts = rows.sparkSession.sparkContext.broadcast(counts)
    common_threshold = counts.mean() + COMMON_EXCESS

    def compute_batch_signatures(texts: pa.Array) -> pa.StructArray:
        shingle_sets = similarity.sets_of(texts)
        prefixes = pa.array(
            [
                similarity.rarest(shingles, broadcast_counts.value)
                for shingles in shingle_sets
            ],
            pa.list_(pa.int64()),
        )
        counter_indices = prefixes.values.to_numpy().view(np.uint64) % np.uint64(
            n_counters
        )
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "n_spare": pa.array(
                [similarity.n_spare(len(shingles)) for shingles in shingle_sets],
                pa.int32(),
            ),
            "digest": pa.array(
                [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            "rarest": prefixes,
            "n_common": sum_segments(
                broadcast_counts.value[counter_indices] > common_threshold,
                prefixes.offsets.to_numpy(),
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_shingles bigint, n_spare int, digest binary, rarest array<bigint>, n_common bigint"
    return assign_node_ids(
        with_text_columns(rows, compute_batch_signatures, schema).drop("text")
    )


def _assign_cells(nodes_df: DataFrame) -> DataFrame:
    """Materialize ``(cell, node)``. Nodes that share a prefix shingle go to the cell keyed by their lowest node id.

    Each node first drops its ``n_spare`` most frequent prefix shingles. This removes nearly all coincidental
    matches while preserving the rarest shared shingle of every similar pair. A node with no shingles left gets no
    cell, and its text is not read again. Shingles of near-duplicates mostly have the same lowest node id, which
    keeps the number of cells small.
    """
    nodes_df = nodes_df.withColumn("n_rare", F.size("rarest") - col("n_common"))
    postings_df = nodes_df.select(
        "node", "n_spare", "n_rare", posexplode("rarest").alias("pos", "shingle")
    )
    is_rare = col("pos") < col("n_rare")
    columns = ("shingle", "node", "n_spare")
    rare_df = postings_df.filter(is_rare).select(
        *columns, count("*").over(Window.partitionBy("shingle")).alias("n_holders")
    )
    shared_df = rare_df.filter(col("n_holders") > 1).union(
        postings_df.filter(~is_rare).select(*columns, lit(None))
    )

    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc_nulls_first("n_holders"), "shingle")
    )
    filtered_df = shared_df.withColumn("place", frequency_rank).filter(
        col("place") > col("n_spare")
    )
    filtered_df = materialize(filtered_df.select("shingle", "node"), "holders")
    cells_df = filtered_df.groupBy("shingle").agg(
        F.min("node").alias("cell"), F.max("node").alias("last")
    )
    cells_df = materialize(
        cells_df.filter(col("cell") < col("last")).drop("last"), "shingle-cells"
    )
    return materialize(
        lookup_join(filtered_df, cells_df, "shingle").select("cell", "node").distinct(),
        "cells",
    )


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("cell", "node"), n_blocks)


def _build_chained_tiles(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Assign nodes to tiles. Small cells are packed whole, and large cells get two consecutive blocks per tile."""
    n_tiles = math.ceil(
        (members_df.agg(F.sum("weight")).first()[0] or 1) / block_shingles
    )
    block = _assign_block("n_blocks")
    last_step = greatest(col("n_blocks") - 2, lit(0))
    steps = array(greatest(block - 1, lit(0)), least(block, last_step))
    tile = pmod(pmod(xxhash64("cell"), lit(n_tiles)) + col("step"), lit(n_tiles))
    tiles_df = (
        members_df.withColumn("step", explode(steps))
        .select(tile.alias("tile"), "node")
        .distinct()
    )
    return tiles_df.withColumns({"asks": lit(True), "label": col("node")})


def _build_unmatched_tiles(
    members_df: DataFrame, components_df: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles pairing each block of nodes outside a cell's largest component with every block of that cell."""
    labelled_df = lookup_join(members_df, components_df, "node", "left").withColumn(
        "label", coalesce("least.node", "node")
    )
    label_weights_df = labelled_df.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight")
    )
    cells_df = label_weights_df.groupBy("cell").agg(
        max_by("label", "weight").alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "n_stray_blocks"
        ),
    )
    labelled_df = lookup_join(
        labelled_df,
        materialize(cells_df.filter(col("n_stray_blocks") > 0), "open-cells"),
        "cell",
    )

    def replicate_to_tiles(
        rows: DataFrame, is_query: bool, n_blocks_col: str, n_other_blocks_col: str
    ) -> DataFrame:
        rows = rows.withColumn(
            "other", explode(sequence(lit(0), col(n_other_blocks_col) - 1))
        )
        blocks = (
            (_assign_block(n_blocks_col), "other")
            if is_query
            else ("other", _assign_block(n_blocks_col))
        )
        return rows.select(
            xxhash64("cell", *blocks).alias("tile"),
            "node",
            lit(is_query).alias("asks"),
            "label",
        )

    unmatched_df = labelled_df.filter(col("label") != col("main"))
    return replicate_to_tiles(unmatched_df, True, "n_stray_blocks", "n_blocks").union(
        replicate_to_tiles(labelled_df, False, "n_blocks", "n_stray_blocks")
    )


def _find_similar_pairs(
    tiles_df: DataFrame, texts_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Materialize edges ``(a, b)``. Repartitions explicitly, as tiles cost far more CPU than their size suggests."""
    tile_texts_df = lookup_join(tiles_df, texts_df, "node").repartition(
        get_shuffle_partitions(tiles_df.sparkSession), "tile"
    )
    edges_df = tile_texts_df.groupBy("tile").applyInArrow(
        lambda tile: similarity.link_tile(tile), "a bigint, b bigint"
    )
    return materialize(edges_df, "links")


def _join(
    docs: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    passthrough_df = docs.drop("text", "n_shingles", "component_id", "kept")
    keyed_df = docs.select(
        struct(passthrough_df["*"]).alias("columns"),
        row_key().alias("key"),
        text_or_empty().alias("text"),
    )
    signatures_df = _compute_signatures(repartition_small_input(keyed_df), similarity)
    rank = struct(
        col("key.doc_id").isNull().alias("no_id"), "key", "node", "n_shingles"
    )
    sets_df = (
        signatures_df.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(rank).alias("rank"))
    )
    sets_df = materialize(sets_df.withColumn("node", col("rank.node")), "sets")

    cells_df = _assign_cells(
        signatures_df.join(
            broadcast_if_small(sets_df.select("node")), "node", "left_semi"
        )
    )
    weights_df = sets_df.select(
        "node", "rank.key", (col("rank.n_shingles") + NODE_SHINGLES).alias("weight")
    )
    members_df = materialize(lookup_join(cells_df, weights_df, "node"), "members")
    cell_sizes_df = members_df.groupBy("cell").agg(
        ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    )
    candidates_df = materialize(members_df.select("key", "node").distinct(), "wanted")
    members_df = lookup_join(
        members_df.drop("key"), materialize(cell_sizes_df, "cell-sizes"), "cell"
    )
    texts_df = materialize(
        lookup_join(keyed_df, candidates_df, "key", keys_like=signatures_df)
        .select("node", "text")
        .distinct(),
        "texts",
    )

    edges_df = _find_similar_pairs(
        _build_chained_tiles(members_df, block_shingles), texts_df, similarity
    )
    components_df = find_connected_components(edges_df, sets_df.select("node", "rank"))
    split_cell_members_df = members_df.filter(col("n_blocks") > 2)
    if not split_cell_members_df.isEmpty():
        extra_edges_df = _find_similar_pairs(
            materialize(
                _build_unmatched_tiles(
                    split_cell_members_df, components_df, block_shingles
                ),
                "tiles",
            ),
            texts_df,
            similarity,
        )
        if not extra_edges_df.isEmpty():
            components_df = find_connected_components(
                edges_df.union(extra_edges_df), sets_df.select("node", "rank")
            )

    canonical_df = lookup_join(sets_df, components_df, "node", "left").select(
        "digest", coalesce("least", "rank")["key"].alias("leader")
    )
    canonical_key = coalesce("leader", "key")
    return lookup_join(
        signatures_df.drop("rarest"),
        materialize(canonical_df, "leaders"),
        "digest",
        "left",
    ).select(
        "columns.*",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("key")).alias("kept"),
    )


def find_similar_texts(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row of ``docs`` without its text, adding ``n_shingles``, ``component_id`` and ``kept``.

    Each text becomes a set of 64-bit hashes of its ``shingle_words``-word shingles, with ASCII letters lowercased.
    A shorter text is a single shingle. Two sets are connected if their Jaccard index is at least ``threshold``,
    compared using integer arithmetic. ``component_id`` is the lowest ``doc_id`` in the connected component, and
    that document is marked ``kept``.

    Null, empty and blank texts match nothing and are kept. Null ids sort last, and ties on id are broken by a hash
    of the text. Repeated rows get the same result. Input columns with the same names as the output columns are
    overwritten, and empty input returns an empty result. ``block_shingles`` bounds per-task memory and does not
    affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    with small_batches(docs.sparkSession):
        return materialize_and_clean_up(
            docs.sparkSession,
            "similar-texts",
            lambda: _join(docs, similarity, block_shingles),
        )


def drop_similar_texts(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row of ``docs`` per component found by ``find_similar_texts``, with all columns unchanged."""
    keyed_df = docs.select("doc_id", "text", row_key().alias("key"))
    return filter_kept_rows(
        docs, find_similar_texts(keyed_df, shingle_words, threshold)
    )
