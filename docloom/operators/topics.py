"""Topic discovery by clustering documents that share distinctive terms.

Uses spherical k-means with the centroids stored as a table with one row per term, so the full vocabulary is used.
Weights are integers and initialization is hash-based, so the result does not depend on partitioning.

Documents are processed in blocks of bounded size. A block receives the centroid row for each of its terms once,
however many of its documents contain the term, and returns its partial sums for that term.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from docloom.operators.joins import lookup_join
from docloom.operators.ranking import top_k_per_group
from docloom.operators.sizing import estimate_partitions
from docloom.scratch import materialize

# Pickle this module's UDFs by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITERATIONS = 6
LABEL_TERMS = 8

# Document vectors are scaled to this L2 norm.
WEIGHT_SCALE = 10_000

# A term with this document frequency gets half its IDF weight, since very rare terms say little about a topic.
HALF_WEIGHT_DOCUMENTS = 3

# Approximate maximum number of vector weights per block. Bounds task memory without affecting results.
BLOCK_WEIGHTS = 1 << 21


def _apply_per_block(
    documents: DataFrame, terms: DataFrame, n_blocks: int, func: Callable, schema: str
) -> DataFrame:
    """Cogroup documents and terms by ``block`` and apply ``func`` to each group."""
    left, right = (
        df.repartitionById(n_blocks, "block").groupBy("block")
        for df in (documents, terms)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Flatten non-empty lists, returning the values and each list's start offset and length."""
    sizes = pc.list_value_length(lists).to_numpy()
    return lists.combine_chunks().flatten(), np.cumsum(sizes) - sizes, sizes


def _normalize_block(
    documents: pa.Table, block_terms: pa.Table, n_topics: int
) -> pa.Table:
    """Build a block's normalized document vectors.

    ``own_topic`` is the fallback topic, derived from the hash of the document's highest-weighted term.
    """
    terms, starts, sizes = _flatten_lists(documents["terms"])
    term_idx = pc.index_in(terms, block_terms["term"].combine_chunks()).to_numpy()
    term_ids, weights, hashes = (
        block_terms[column].to_numpy()[term_idx]
        for column in ("number", "weight", "hash")
    )
    norms = np.sqrt(np.add.reduceat(weights * weights, starts))
    weights = np.ceil(weights * WEIGHT_SCALE / np.repeat(norms, sizes)).astype(np.int64)
    offsets = pa.array(np.append(starts, len(terms)), pa.int32())
    columns = {
        "id": documents["id"],
        "block": documents["block"],
        "numbers": pa.ListArray.from_arrays(offsets, term_ids),
        "weights": pa.ListArray.from_arrays(offsets, weights.astype(np.int16)),
        "own_topic": np.maximum.reduceat(weights * n_topics + hashes % n_topics, starts)
        % n_topics,
    }
    return pa.table(columns)


def _build_unit_vectors(
    terms: DataFrame, n_topics: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the document vectors, each block's ``(block, term, number)`` vocabulary, and the number of blocks.

    Both DataFrames are materialized. Each vector is one row, with term ids in ``numbers`` and IDF-based ``weights``.
    """
    documents = materialize(
        terms.groupBy("id").agg(collect_set("term").alias("terms")), "term-bags"
    )
    n_documents, n_weights = documents.agg(
        count("*"), zeroifnull(F.sum(size("terms")))
    ).first()
    n_blocks = max(estimate_partitions(documents), math.ceil(n_weights / BLOCK_WEIGHTS))
    documents = documents.filter(size("terms") > 0).withColumn(
        "block", pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    )
    term_counts = documents.repartitionById(n_blocks, "block").select(
        "block", explode("terms").alias("term")
    )
    term_counts = materialize(
        term_counts.groupBy("block", "term").count(), "term-counts"
    )
    doc_freq = F.sum("count")
    weight = (
        log((n_documents + 1) / doc_freq)
        * doc_freq
        / (doc_freq + HALF_WEIGHT_DOCUMENTS)
    )
    weights = term_counts.groupBy("term").agg(
        ceil(weight * WEIGHT_SCALE).alias("weight")
    )
    weights = materialize(
        weights.withColumn("number", monotonically_increasing_id()), "term-weights"
    )
    block_terms = materialize(
        lookup_join(term_counts.drop("count"), weights, "term"), "block-terms"
    )

    key_ddl = documents.select("id", "block").schema.toDDL()
    hashed_terms = block_terms.withColumn("hash", xxhash64("term"))
    schema = (
        f"{key_ddl}, numbers array<bigint>, weights array<smallint>, own_topic bigint"
    )
    vectors = _apply_per_block(
        documents,
        hashed_terms,
        n_blocks,
        lambda docs, vocab: _normalize_block(docs, vocab, n_topics),
        schema,
    )
    return materialize(vectors, "term-vectors"), block_terms, n_blocks


def _aggregate_per_topic(sql_template: str, n_topics: int) -> Column:
    """Build an array with one SQL aggregate per topic, substituting the topic index for ``{0}`` in ``sql_template``."""
    return expr(f"array({', '.join(map(sql_template.format, range(n_topics)))})")


def _init_centroids(vectors: DataFrame, n_topics: int, seed: int) -> DataFrame:
    """Materialize the initial centroids as ``(number, centres)``: each term's weight in each topic's seed document."""
    sampled = (
        vectors.select(xxhash64("id", lit(seed)).alias("draw"), "id")
        .orderBy("draw")
        .limit(n_topics)
    )
    seed_docs = sampled.agg(sort_array(collect_list("id")).alias("ids")).select(
        posexplode("ids").alias("topic", "id")
    )
    entries = inline(arrays_zip("numbers", "weights")).alias("number", "weight")
    by_term = (
        vectors.join(broadcast(materialize(seed_docs, "topics")), "id")
        .select("topic", entries)
        .groupBy("number")
    )
    return materialize(
        by_term.agg(
            _aggregate_per_topic("sum(if(topic = {0}, weight, 0))", n_topics).alias(
                "centres"
            )
        ),
        "centres",
    )


def _assign_nearest_centroids(
    vectors: pa.Table, centroids: pa.Table, norms: list[float]
) -> tuple[np.ndarray, pa.Table]:
    """Return the topic of each document in a block, and the block's partial sums for the next centroids.

    A document that shares no term with any centroid falls back to ``own_topic``, set by its highest-weighted term.
    """
    term_ids, starts, sizes = _flatten_lists(vectors["numbers"])
    terms = term_ids.dictionary_encode()
    weights = _flatten_lists(vectors["weights"])[0].to_numpy().astype(np.int64)
    term_idx = terms.indices.to_numpy().astype(np.intp)
    sums = np.zeros((len(norms), len(terms.dictionary)), np.int64)
    if len(centroids):
        centroid_weights = (
            _flatten_lists(centroids["centres"])[0]
            .to_numpy()
            .reshape(len(centroids), -1)
        )
        sums[:, pc.index_in(centroids["number"], terms.dictionary).to_numpy()] = (
            centroid_weights.T
        )
    topics = vectors["own_topic"].to_numpy().astype(np.int32)
    best_cosines = np.zeros(len(vectors))
    for topic in np.flatnonzero(norms):
        cosines = (
            np.add.reduceat(sums[topic].take(term_idx) * weights, starts) / norms[topic]
        )
        topics[cosines > best_cosines] = topic
        best_cosines = np.maximum(best_cosines, cosines)
    sums.fill(0)
    np.add.at(sums, (np.repeat(topics, sizes), term_idx), weights)
    partial_sums = pa.ListArray.from_arrays(
        np.arange(0, sums.size + 1, len(norms), np.int32), sums.T.ravel()
    )
    return topics, pa.table({"number": terms.dictionary, "centres": partial_sums})


def _run_kmeans_iteration(
    vectors: DataFrame,
    block_terms: DataFrame,
    n_blocks: int,
    centroids: DataFrame,
    n_topics: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(id, topic)`` assignments for the given centroids, and the updated centroids.

    The updated centroids are materialized and hold each term's summed weight per topic.
    """
    norm_sql = "sqrt(sum(CAST(centres[{0}] AS DECIMAL(19)) * centres[{0}]))"
    norms = centroids.agg(_aggregate_per_topic(norm_sql, n_topics)).first()[0]
    # Force a sort-merge join: centroids are mostly zeros, so their on-disk size understates the cost of a broadcast.
    centroids_by_block = block_terms.select("block", "number").join(
        centroids.hint("merge"), "number"
    )

    def assign_topics(block_vectors: pa.Table, block_centroids: pa.Table) -> pa.Table:
        return pa.table(
            {
                "id": block_vectors["id"],
                "topic": _assign_nearest_centroids(
                    block_vectors, block_centroids, norms
                )[0],
            }
        )

    def compute_partial_sums(
        block_vectors: pa.Table, block_centroids: pa.Table
    ) -> pa.Table:
        return _assign_nearest_centroids(block_vectors, block_centroids, norms)[1]

    assignments = _apply_per_block(
        vectors,
        centroids_by_block,
        n_blocks,
        assign_topics,
        f"{vectors.select('id').schema.toDDL()}, topic int",
    )
    valid_vectors = vectors.dropna(subset="id").drop("id")
    partial_sums = _apply_per_block(
        valid_vectors,
        centroids_by_block,
        n_blocks,
        compute_partial_sums,
        "number bigint, centres array<bigint>",
    ).groupBy("number")
    return assignments, materialize(
        partial_sums.agg(
            _aggregate_per_topic("sum(centres[{0}])", n_topics).alias("centres")
        ),
        "centres",
    )


def discover_topics(terms: DataFrame, n_topics: int, seed: int = 1) -> DataFrame:
    """Return ``(id, topic, topic_terms)`` for every document in ``(id, term)``.

    Each document is assigned a single topic, which suits short texts and faceted browsing. The initial centroids are
    the documents with the lowest id hashes. ``topic_terms`` labels the topic with its highest-weighted terms.
    """
    vectors, block_terms, n_blocks = _build_unit_vectors(terms, n_topics)
    centroids = _init_centroids(vectors, n_topics, seed)
    for _ in range(ITERATIONS):
        assignments, centroids = _run_kmeans_iteration(
            vectors, block_terms, n_blocks, centroids, n_topics
        )

    centroid_terms = centroids.hint("merge").join(
        block_terms.select("number", "term").distinct(), "number"
    )
    weights = centroid_terms.select(
        "term", posexplode("centres").alias("topic", "weight")
    ).filter(col("weight") > 0)
    top_terms = top_k_per_group(
        weights, ["topic"], [desc("weight"), "term"], LABEL_TERMS
    ).groupBy("topic")
    labels = top_terms.agg(
        sort_array(collect_list(struct("place", "term")))["term"].alias("topic_terms")
    )
    return assignments.join(broadcast(labels), "topic").select(
        "id", "topic", "topic_terms"
    )
