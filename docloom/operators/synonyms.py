"""Synonym discovery based on the similarity of term co-occurrence vectors.

A term's vector holds its positive pointwise mutual information (PPMI) with each context term, feature-hashed into a
fixed number of dimensions. The method is count-based, so it scales with the corpus and is deterministic.

Every term has a vector, and the vectors stay in a DataFrame. All pairs that could reach the similarity threshold are
compared, two buckets of terms at a time. The search is therefore exact, and its run time is quadratic in the
vocabulary size. Storage is not quadratic: each bucket is materialized once, and tasks read bucket pairs from there.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from docloom.operators.joins import lookup_join
from docloom.operators.ranking import top_k_per_group
from docloom.operators.sizing import estimate_partitions
from docloom.scratch import materialize

# Pickle this module's UDFs by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Two terms co-occur if they are at most this many terms apart.
CONTEXT_WINDOW = 5

# Added to the observed and expected counts of a pair to down-weight chance co-occurrences of rare terms.
SMOOTHING = 5.0

DIMENSIONS = 512

# Weights are fixed-point integers with this scale, so that summation order cannot affect results.
WEIGHT_SCALE = 10_000

# Each vector gets an extra dimension of its own with this weight. This keeps rare terms that co-occur only once
# from being scored as similar.
SHRINKAGE = WEIGHT_SCALE

# Maximum number of terms per bucket. Bounds task memory without affecting results.
BUCKET_TERMS = 1024

# Similarities are rounded to this many decimals.
DECIMALS = 6

# Upper bound on the error of a single-precision cosine similarity.
SIMILARITY_TOLERANCE = 1e-3

BUCKET_SCHEMA = "ceiling double, terms array<string>, places binary, weights binary"


def build_context_vectors(occurrences: DataFrame) -> DataFrame:
    """Build ``(term, context, weight)`` from ``(id, pos, term)``, where ``context`` is a co-occurring term's hash."""
    doc_window = Window.partitionBy("id").orderBy("pos")
    next_terms = array(
        *(
            lead("term", offset).over(doc_window)
            for offset in range(1, CONTEXT_WINDOW + 1)
        )
    )
    pairs = materialize(
        occurrences.select("term", next_terms.alias("following"))
        .select("term", explode("following").alias("context"))
        .filter(col("context").isNotNull())
        .groupBy(
            least("term", "context").alias("term"),
            greatest("term", "context").alias("context"),
        )
        .count(),
        "meetings",
    )
    cooccurrences = pairs.union(pairs.select("context", "term", "count"))
    totals = materialize(
        cooccurrences.groupBy("term").agg(F.sum("count").alias("n_term")),
        "meeting-totals",
    )
    n_total = totals.agg(F.sum("n_term")).first()[0] or 1

    def build_pmi_entry(term_col: str, context_col: str) -> Column:
        expected = col(f"n_{term_col}") / n_total * col(f"n_{context_col}")
        weight = (
            WEIGHT_SCALE * log((col("count") + SMOOTHING) / (expected + SMOOTHING))
        ).cast("bigint")
        return struct(
            col(term_col).alias("term"),
            xxhash64(context_col).alias("context"),
            weight.alias("weight"),
        )

    pairs_with_totals = lookup_join(
        lookup_join(pairs, totals, "term"),
        totals.toDF("context", "n_context"),
        "context",
        keys_like=pairs,
    )
    symmetric_entries = array(
        build_pmi_entry("term", "context"), build_pmi_entry("context", "term")
    )
    return pairs_with_totals.select(inline(symmetric_entries)).filter(col("weight") > 0)


def _pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``(term, cells, ceiling)`` rows into buckets with ``BUCKET_SCHEMA``.

    ``places`` holds the flat index of each weight in the bucket's matrix.
    """
    for batch in batches:
        for start in range(0, len(batch), BUCKET_TERMS):
            bucket = batch.slice(start, BUCKET_TERMS).sort_by("term")
            terms = bucket["term"].to_pylist()
            entries = bucket["cells"].flatten()
            rows = np.repeat(np.arange(len(terms)), bucket["cells"].value_lengths())
            record = {
                "ceiling": bucket["ceiling"].to_numpy().max(),
                "terms": terms,
                "places": (rows * DIMENSIONS + entries.field("dimension").to_numpy())
                .astype(np.int32)
                .tobytes(),
                "weights": entries.field("weight")
                .to_numpy()
                .astype(np.float64)
                .tobytes(),
            }
            yield pa.RecordBatch.from_pylist([record])


def _candidate_bucket_pairs(
    hashed_vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each ``(low, high)`` bucket pair once, pruning pairs whose upper bound is below ``min_similarity``."""
    sorted_vectors = hashed_vectors.repartitionByRange(
        estimate_partitions(hashed_vectors), "ceiling", "term"
    ).sortWithinPartitions("ceiling")
    numbered_buckets = sorted_vectors.mapInArrow(
        _pack_buckets, BUCKET_SCHEMA
    ).withColumn("number", monotonically_increasing_id())
    buckets = materialize(numbered_buckets, "buckets")
    low, high = (buckets.select(struct("*").alias(side)) for side in ("low", "high"))
    is_candidate = (
        col("low.ceiling") * col("high.ceiling")
        >= min_similarity - SIMILARITY_TOLERANCE
    )
    return low.join(
        high.hint("shuffle_replicate_nl"),
        (col("low.number") <= col("high.number")) & is_candidate,
    )


class _Bucket:
    """An unpacked bucket of vectors, sorted by term. ``units`` holds the normalized vectors in single precision."""

    def __init__(self, packed: pa.StructScalar):
        self.number = packed["number"].as_py()
        self.terms = packed["terms"].values
        flat_indices = np.frombuffer(packed["places"].as_py(), np.int32)
        self._weights = np.frombuffer(packed["weights"].as_py(), np.float64)
        self._rows, self._dimensions = np.divmod(flat_indices, DIMENSIONS)
        self.lengths = np.sqrt(
            np.bincount(self._rows, self._weights**2, len(self.terms)) + SHRINKAGE**2
        )
        self.units = np.zeros((len(self.terms), DIMENSIONS), np.float32)
        self.units.reshape(-1)[flat_indices] = self._weights / self.lengths[self._rows]

    def exact(self, rows: np.ndarray) -> np.ndarray:
        matrix = np.zeros(self.units.shape)
        matrix[self._rows, self._dimensions] = self._weights
        return matrix[rows]


def _find_nearest_in_pair(
    low: _Bucket, high: _Bucket, k: int, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield each term's ``k`` nearest neighbours in the other bucket.

    Pairs are prefiltered against ``min_similarity`` in single precision, then rescored in double precision.
    """
    is_candidate = low.units @ high.units.T >= min_similarity - SIMILARITY_TOLERANCE
    if low.number == high.number:
        np.fill_diagonal(is_candidate, False)
    if not is_candidate.any():
        return
    low_idx = np.flatnonzero(is_candidate.any(axis=1))
    high_idx = np.flatnonzero(is_candidate.any(axis=0))
    dot_products = low.exact(low_idx) @ high.exact(high_idx).T
    cosines = np.round(
        dot_products / np.outer(low.lengths[low_idx], high.lengths[high_idx]), DECIMALS
    )
    rows, columns = np.nonzero(
        (cosines >= min_similarity) & is_candidate[np.ix_(low_idx, high_idx)]
    )
    similarity = cosines[rows, columns]
    sides = [(low.terms, low_idx[rows]), (high.terms, high_idx[columns])]
    for (terms, term_idx), (synonyms, synonym_idx) in (
        [sides] if low.number == high.number else [sides, sides[::-1]]
    ):
        order = np.lexsort((synonym_idx, -similarity, term_idx))
        top_k = order[
            np.arange(len(term_idx)) - np.searchsorted(term_idx[order], term_idx[order])
            < k
        ]
        neighbours = {
            "term": terms.take(term_idx[top_k]),
            "synonym": synonyms.take(synonym_idx[top_k]),
            "similarity": similarity[top_k],
        }
        yield pa.record_batch(neighbours)


def _compare_bucket_pairs(
    batches: Iterator[pa.RecordBatch], k: int, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Apply ``_find_nearest_in_pair`` to each pair from ``_candidate_bucket_pairs``.

    A low bucket shared by consecutive pairs is unpacked only once.
    """
    low_bucket = None
    for batch in batches:
        for low, high in zip(batch["low"], batch["high"]):
            if low_bucket is None or low_bucket.number != low["number"].as_py():
                low_bucket = _Bucket(low)
            yield from _find_nearest_in_pair(
                low_bucket, _Bucket(high), k, min_similarity
            )


def find_similar_terms(vectors: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """Return ``(term, place, synonym, similarity)`` for the ``k`` nearest neighbours of each term.

    ``vectors`` is the output of ``build_context_vectors``.
    """
    signed_weight = when(col("context") < 0, -col("weight")).otherwise(col("weight"))
    entries = vectors.groupBy(
        "term", pmod("context", lit(DIMENSIONS)).alias("dimension")
    )
    entries = entries.agg(F.sum(signed_weight).alias("weight")).groupBy("term")
    squared_norm = F.sum(F.pow("weight", 2))
    # Cosine similarity is bounded by the ratio of a vector's norm without shrinkage to its norm with shrinkage.
    upper_bound = sqrt(squared_norm / (squared_norm + SHRINKAGE**2)).alias("ceiling")
    hashed_vectors = entries.agg(
        collect_list(struct("dimension", "weight")).alias("cells"), upper_bound
    )
    hashed_vectors = materialize(
        hashed_vectors.filter(col("ceiling") >= min_similarity - 10**-DECIMALS),
        "hashed-vectors",
    )
    neighbours = _candidate_bucket_pairs(hashed_vectors, min_similarity).mapInArrow(
        lambda batches: _compare_bucket_pairs(batches, k, min_similarity),
        "term string, synonym string, similarity double",
    )
    top_synonyms = top_k_per_group(
        neighbours, ["term"], [desc("similarity"), "synonym"], k
    )
    return top_synonyms.select("term", "place", "synonym", "similarity")
