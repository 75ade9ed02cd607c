"""Pack documents into training sequences, following each document with its nearest neighbours by BM25 score.

The inverted index is sharded by document and uses corpus-wide IDF weights. Seed documents are searched in rounds of
bounded size. Every shard scores all its open (not fully packed) documents against every seed of a round, the hits
are merged, and the seeds greedily claim their top hits. A seed whose hits were claimed by others is retried rather
than given a worse match. The search is exact, and its cost is quadratic in the corpus size.

A shard supplies seeds until it has less than one window of tokens left, which becomes its last sequence. To keep
those sequences coherent, shards are clustered by topic: the corpus is range-partitioned by weighted MinHash key.
"""

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    rpad,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from docloom.llm.batches import (
    PIECE_BYTES,
    SLICE_ENTRIES,
    compute_histogram,
    lengths_to_offsets,
    pack_binary,
    pieces,
    expand_ranges,
    find_run_starts,
    small_batches,
    split_ranges_by_size,
    sum_segments,
    unpack_binary,
)
from docloom.llm.corpus import text_or_empty
from docloom.llm.shards import KEYS_PER_SHARD, KeyRanges, chunk_by_size
from docloom.llm.tokenizer import ID_TYPE, DocumentEncoder, broadcast_tokenizer
from docloom.llm.words import hash_words
from docloom.operators.sizing import broadcast_if_small, repartition_small_input
from docloom.scratch import materialize, scratch_scope

# Words are hashed to term ids of this many bits, which caps the IDF table at 4 MB.
TERM_BITS = 20

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Terms in more than this fraction of a shard's documents are also stored as dense rows, which are faster to sum.
DENSE_SHARE = 1 / 24

SHARD_BYTES = 4 * 1024 * 1024

# Per-row overhead added to the text size, which bounds the number of rows in a shard.
ROW_BYTES = 256

# Bit widths in a row's sort key: one per MinHash term, then a salt that spreads a frequent topic or a group of
# duplicates over many shards. Together they fit in the 53-bit significand of a double.
DRAW_BITS, SALT_BITS = (TERM_BITS, 12), 20

# Maximum seeds and total hits per search round. Neither restricts which documents a seed can match.
WAVE_SEEDS, WAVE_HITS = 1 << 13, 1 << 19

# Sort order in which a round's seeds are stored and assigned their hits.
SEED_ORDER = ["is_whole", "salt", "row"]

# Number of seeds scored per batch. The hits of a batch are merged in a single task.
QUERY_BATCH = 128

# Cross-shard search quantizes weights to multiples of this step, so summation order cannot change a ranking.
WEIGHT_STEP = 2.0**-10

# A task buffers this many postings, or this many documents, before scoring a round. Each block has to look up
# every term of every seed, regardless of its size.
BLOCK_POSTINGS, BLOCK_TEXTS = 3 << 19, 1 << 13

# A posting in an index block. The quantized weight fits for any corpus of fewer than 2^42 documents.
POSTING_DTYPE = np.dtype([("weight", "<u2"), ("text", "<u2")])

# Approximate number of postings added to the scores at a time, sized to stay in the CPU cache.
ADDED_POSTINGS = 1 << 16

# A cut describes one piece of a ``row``. ``left`` is the row's number of unassigned tokens before the cut.
CUT_COLUMNS = ["row", "left", "length", "sequence_id", "offset"]

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term id, document index and term frequency of each posting, sorted by term."""
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", " ")
    )
    starts, ends = (
        np.flatnonzero(np.diff(data > ord(" "), prepend=False)).reshape(-1, 2).T
    )
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    occurrences = np.sort(hash_words(data, starts, ends, TERM_BITS) << 32 | doc_indices)
    run_starts = find_run_starts(occurrences)
    postings = occurrences[run_starts]
    return (
        postings >> 32,
        postings & 0xFFFFFFFF,
        np.diff(run_starts, append=len(occurrences)),
    )


def _compute_idf(n_docs: int, doc_freqs: np.ndarray | float) -> np.ndarray:
    return np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)


def _broadcast_idf(texts_df: DataFrame, n_docs: int) -> Broadcast:
    """Broadcast the corpus-wide IDF of each term, computed in slices to avoid copying the whole table."""
    doc_freqs = compute_histogram(
        repartition_small_input(texts_df),
        "text",
        lambda texts: _postings(texts)[0],
        1 << TERM_BITS,
    )
    idf = np.empty(len(doc_freqs), np.float32)
    for start in range(0, len(idf), SLICE_ENTRIES):
        idf[start : start + SLICE_ENTRIES] = _compute_idf(
            n_docs, doc_freqs[start : start + SLICE_ENTRIES]
        )
    return texts_df.sparkSession.sparkContext.broadcast(idf)


def _waits(idf: np.ndarray, n_docs: int) -> np.ndarray:
    """Return each term's exponential variate, with its IDF as the rate, for each weighted MinHash draw.

    The random seed is fixed so all tasks agree. Terms unique to one document match no neighbour and get infinity.
    """
    variates = np.random.default_rng(0).standard_exponential(
        (len(DRAW_BITS), len(idf)), np.float32
    )
    is_shared = idf < _compute_idf(n_docs, 1.5)
    return np.divide(
        variates, idf, out=np.full_like(variates, np.inf), where=is_shared & (idf > 0)
    )


def compute_topic_keys(texts: pa.Array, minhash_variates: np.ndarray) -> np.ndarray:
    """Pack each text's weighted MinHash terms into one key. ``minhash_variates`` is indexed by draw and term."""
    terms, doc_indices, term_freqs = _postings(texts)
    saturation = (1 + K1 / term_freqs).astype(np.float32)
    keys = np.zeros(len(texts), np.int64)
    for variates, n_bits in zip(minhash_variates, DRAW_BITS, strict=True):
        # Positive floats sort like their bit patterns, so the minimum entry holds the smallest variate and its term.
        entries = (variates[terms] * saturation).view(np.int32).astype(
            np.int64
        ) << TERM_BITS | terms
        min_entries = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_entries, doc_indices, entries)
        keys = keys << n_bits | min_entries & ((1 << n_bits) - 1)
    return keys


def _partition_by_topic(
    df: DataFrame, idf: Broadcast, n_docs: int, n_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return ``(doc_id, text, shard)`` sorted by topic key, with one ``shard`` number per task's key range.

    Terms are sampled in proportion to their ``idf``. The number of tasks and the number of index shards per task
    both grow with the square root of the corpus size, ``n_bytes``.
    """

    def add_sort_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash_variates = _waits(idf.value, n_docs)
        for batch in pieces(batches, "text"):
            salts = batch["row_hash"].to_numpy() >> (64 - SALT_BITS) & (
                (1 << SALT_BITS) - 1
            )
            sort_keys = (
                compute_topic_keys(batch["text"], minhash_variates) << SALT_BITS | salts
            )
            yield batch.drop_columns("row_hash").append_column(
                "place", pa.array(sort_keys)
            )

    n_shards = max(math.ceil(n_bytes / shard_bytes), 1)
    n_tasks = min(n_shards, math.ceil(2 * math.sqrt(n_shards)))
    sample_interval = max(math.ceil(n_bytes / (n_tasks * KEYS_PER_SHARD)), 1)
    hashed_df = df.withColumn("row_hash", xxhash64("doc_id", "text"))
    schema = f"{df.schema.toDDL()}, place bigint"
    sample_df = hashed_df.filter(
        pmod("row_hash", lit(sample_interval)) < ROW_BYTES + octet_length("text")
    )
    ranges = KeyRanges.from_sample(
        sample_df.mapInArrow(add_sort_key, schema), "place", n_tasks
    )
    return ranges.sort(
        hashed_df.mapInArrow(add_sort_key, schema), "doc_id", "text"
    ).drop("place")


def _compute_bm25_postings(
    texts: pa.Array, idf: np.ndarray, mean_bytes: float
) -> tuple[np.ndarray, ...]:
    """Return each posting's term id, document index and BM25 weight, sorted by term. Document length is in bytes."""
    terms, doc_indices, term_freqs = _postings(texts)
    length_norms = K1 * (1 - B + B * pc.binary_length(texts).to_numpy() / mean_bytes)
    return (
        terms,
        doc_indices,
        idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norms[doc_indices]),
    )


class IndexShard:
    """A BM25 index over one shard, in which any indexed document can be used as the query."""

    def __init__(self, texts: pa.Array, idf: np.ndarray, mean_bytes: float):
        terms, self._docs, self._weights = _compute_bm25_postings(
            texts, idf, mean_bytes
        )
        self._starts = find_run_starts(terms)
        self._sizes = np.diff(self._starts, append=len(terms))
        list_ids = np.repeat(np.arange(len(self._starts)), self._sizes)

        is_dense = self._sizes > DENSE_SHARE * len(texts)
        self._rows = np.cumsum(is_dense) - 1
        self._dense = np.zeros((is_dense.sum(), len(texts)), np.float32)
        in_dense = is_dense[list_ids]
        self._dense[self._rows[list_ids[in_dense]], self._docs[in_dense]] = (
            self._weights[in_dense]
        )

        # A document's query is the posting lists it shares with other documents, in two runs: sparse, then dense.
        queries = np.sort(
            ((2 * self._docs + in_dense) << 32 | list_ids)[self._sizes[list_ids] > 1]
        )
        self._lists = queries & 0xFFFFFFFF
        self._runs = np.searchsorted(queries >> 32, np.arange(2 * len(texts) + 1))

    def neighbours(self, seed: int, is_unused: np.ndarray) -> Iterator[int]:
        """Yield all unused documents by descending BM25 score for the seed's terms, breaking ties by position."""
        sparse_ids, dense_ids = (
            self._lists[self._runs[run] : self._runs[run + 1]]
            for run in (2 * seed, 2 * seed + 1)
        )
        posting_indices = expand_ranges(
            self._starts[sparse_ids], self._sizes[sparse_ids]
        )
        scores = self._dense.take(self._rows[dense_ids], axis=0).sum(axis=0)
        scores += np.bincount(
            self._docs[posting_indices], self._weights[posting_indices], len(is_unused)
        )
        candidates = np.flatnonzero(is_unused)
        yield from candidates[np.argsort(-scores[candidates], kind="stable")]


class IndexBlock:
    """A BM25 index block for arbitrary queries. Each entry packs a term id (high bits) and a ``POSTING_DTYPE``."""

    def __init__(self, entries: np.ndarray, n_docs: int):
        entries.sort()
        starts = find_run_starts(entries >> 32)
        postings = entries.astype("<u4").view(POSTING_DTYPE)
        sizes = np.diff(starts, append=len(entries))
        is_dense = sizes > DENSE_SHARE * n_docs
        n_dense = is_dense.sum()
        in_dense = np.repeat(is_dense, sizes)

        # Prefer float32: it is faster, and sums integers exactly up to 2^24.
        dtype = (
            np.float32
            if np.bincount(postings["text"], postings["weight"], 1).max() < 1 << 24
            else np.float64
        )
        self._dense = np.zeros((n_dense, n_docs), dtype)
        dense_postings = postings.compress(in_dense)
        self._dense[
            np.repeat(np.arange(n_dense), sizes[is_dense]), dense_postings["text"]
        ] = dense_postings["weight"]
        self._sizes = sizes[~is_dense]
        self._lists = pack_binary(
            postings.view("<u4")[~in_dense], lengths_to_offsets(self._sizes)
        )

        # Map terms to slots: posting lists count up from 1, dense rows count down from -1, and 0 means absent.
        self._places = np.zeros(1 << TERM_BITS, np.int32)
        self._places[entries[starts] >> 32] = np.where(
            is_dense, -np.cumsum(is_dense), np.cumsum(~is_dense)
        )

    def scores(self, queries: pa.Array) -> np.ndarray:
        """Score every document, in ``WEIGHT_STEP`` units, against queries given as packed lists of distinct terms."""
        (terms, offsets), (n_dense, n_docs) = (
            unpack_binary(queries, np.int32),
            self._dense.shape,
        )
        slots = self._places.take(terms)
        query_ids = np.arange(len(queries))
        dense = np.flatnonzero(slots < 0)
        sparse = np.flatnonzero(slots > 0)
        query_matrix = np.zeros((len(queries), n_dense), self._dense.dtype)
        query_matrix[
            np.repeat(query_ids, np.diff(np.searchsorted(dense, offsets))),
            -1 - slots.take(dense),
        ] = 1
        scores = query_matrix @ self._dense
        list_ids = slots.take(sparse) - 1
        offsets = np.searchsorted(sparse, offsets)
        n_postings = sum_segments(self._sizes.take(list_ids), offsets)
        for start, end in split_ranges_by_size(n_postings, ADDED_POSTINGS):
            posting_lists = self._lists.take(list_ids[offsets[start] : offsets[end]])
            postings = np.frombuffer(
                posting_lists.buffers()[2] or b"",
                POSTING_DTYPE,
                n_postings[start:end].sum(),
            )
            flat_indices = np.repeat(
                query_ids[: end - start] * n_docs, n_postings[start:end]
            )
            flat_indices += postings["text"]
            np.add.at(
                scores[start:end].reshape(-1),
                flat_indices,
                postings["weight"].astype(scores.dtype),
            )
        return scores.astype(np.float32, copy=False)


def _iter_index_blocks(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray, mean_bytes: float
) -> Iterator[tuple[np.ndarray, IndexBlock]]:
    """Split ``(row, left, salt, text)`` into bounded blocks, yielding the first three columns and a text index."""
    batches = (
        batch.slice(start, BLOCK_TEXTS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_TEXTS)
    )
    batch_iter = pieces(batches, "text")
    for first_batch in batch_iter:
        columns, entries, n_docs = [], [], 0
        for sub_batch in chain([first_batch], batch_iter):
            terms, doc_indices, weights = _compute_bm25_postings(
                sub_batch["text"], idf, mean_bytes
            )
            quantized_weights = np.ceil(
                weights.astype(np.float32) / WEIGHT_STEP
            ).astype(np.int64)
            entries.append(
                terms << 32 | (n_docs + doc_indices) << 16 | quantized_weights
            )
            columns.append(
                np.stack(
                    [sub_batch[name].to_numpy() for name in ("row", "left", "salt")]
                )
            )
            n_docs += len(sub_batch)
            if n_docs >= BLOCK_TEXTS or sum(map(len, entries)) >= BLOCK_POSTINGS:
                break
        yield np.hstack(columns), IndexBlock(np.concatenate(entries), n_docs)


def fill_windows(
    index: IndexShard, n_tokens: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(document, start, length)`` for the pieces that fill consecutive windows without gaps.

    Each window holds a seed followed by its neighbours. A document that overflows is split, and its remainder seeds
    the next window. After an exact fit, the first unused document becomes the seed.
    """
    is_unused = np.ones(len(n_tokens), bool)
    n_packed = np.zeros_like(n_tokens)
    seed = None
    while seed is not None or is_unused.any():
        seed = is_unused.argmax() if seed is None else seed
        capacity = window
        for doc in chain([seed], index.neighbours(seed, is_unused)):
            length = min(n_tokens[doc] - n_packed[doc], capacity)
            yield doc, n_packed[doc], length
            is_unused[doc], n_packed[doc], capacity = (
                False,
                n_packed[doc] + length,
                capacity - length,
            )
            if not capacity:
                break
        seed = doc if n_packed[doc] < n_tokens[doc] else None


def _compute_ranking_keys(scores: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return integer keys that sort by score, with the 32-bit ``salts`` as the tie-breaker."""
    return np.left_shift(scores.view(np.int32), 32, dtype=np.int64) | salts


def _select_top_k_texts(
    scores: np.ndarray, seed_salts: np.ndarray, doc_salts: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each seed's top ``k`` documents. Salts are only used to break ties at the cutoff."""
    is_top = scores >= np.partition(scores, -k)[:, -k, None]
    tied = np.flatnonzero(is_top.sum(axis=1, dtype=np.int32) > k)
    selected = np.argpartition(
        _compute_ranking_keys(scores[tied], seed_salts[tied, None] ^ doc_salts), -k
    )[:, -k:]
    is_top[tied] = False
    is_top[tied[:, None], selected] = True
    return np.flatnonzero(is_top).reshape(-1, k) % len(doc_salts)


def _select_top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return each seed's top ``k`` hits by ranking key, in no particular order."""
    return np.take_along_axis(hits, np.argpartition(hits[:1], -k)[..., -k:], 2)


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _iter_query_batches(seeds: pa.Table, terms_uri: str | None) -> Iterator[pa.Array]:
    """Yield the seeds' ``terms`` in batches, streaming them from ``terms_uri`` if it is given."""
    if terms_uri is None:
        yield from (batch["terms"] for batch in seeds.to_batches(QUERY_BATCH))
        return
    with _open_input_file(terms_uri) as file:
        reader = pq.ParquetFile(file, buffer_size=1 << 20, pre_buffer=False)
        yield from (
            batch["terms"]
            for batch in reader.iter_batches(
                QUERY_BATCH, columns=["terms"], use_threads=False
            )
        )


def _search(
    candidates_df: DataFrame,
    seeds: pa.Table,
    k: int,
    idf: Broadcast,
    mean_bytes: float,
    terms_uri: str | None = None,
) -> np.ndarray:
    """Find each seed's top ``k`` hits among the ``(row, left, salt, text)`` candidates.

    Returns row ids and remaining token counts, each indexed by seed and rank, with -1 for missing hits. Ties are
    broken by the salts of both seed and candidate, so duplicates do not all claim the same neighbours.
    Hits are merged and ranked on the executors, so the collected result does not grow with the number of tasks.
    """
    sc = candidates_df.sparkSession.sparkContext
    seeds_broadcast = sc.broadcast(seeds)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = seeds_broadcast.value["salt"].to_numpy()
        top_hits = np.full((3, len(salts), k), -1, np.int64)
        for (row_ids, remaining, doc_salts), index in _iter_index_blocks(
            batches, idf.value, mean_bytes
        ):
            span = slice(0)
            for queries in _iter_query_batches(seeds_broadcast.value, terms_uri):
                span = slice(span.stop, span.stop + len(queries))
                scores = index.scores(queries)
                top = _select_top_k_texts(
                    scores, salts[span], doc_salts, min(k, len(row_ids))
                )
                keys = _compute_ranking_keys(
                    np.take_along_axis(scores, top, 1),
                    salts[span, None] ^ doc_salts[top],
                )
                block_hits = np.stack([keys, row_ids[top], remaining[top]])
                top_hits[:, span] = _select_top_k_hits(
                    np.dstack([top_hits[:, span], block_hits]), k
                )
        for batch_id, start in enumerate(range(0, len(salts), QUERY_BATCH)):
            yield pa.record_batch(
                {
                    "number": [batch_id],
                    "hits": [top_hits[:, start : start + QUERY_BATCH].tobytes()],
                }
            )

    def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = {}
        for record in (record for batch in batches for record in batch.to_pylist()):
            batch_id = record["number"]
            new_hits = np.frombuffer(record["hits"], np.int64).reshape(3, -1, k)
            merged[batch_id] = (
                _select_top_k_hits(np.dstack([merged[batch_id], new_hits]), k)
                if batch_id in merged
                else new_hits
            )
        for batch_id, top_hits in merged.items():
            sorted_hits = np.take_along_axis(top_hits[1:], np.argsort(-top_hits[:1]), 2)
            yield pa.record_batch(
                {"number": [batch_id], "hits": [sorted_hits.tobytes()]}
            )

    schema = "number bigint, hits binary"
    n_tasks = min(sc.defaultParallelism, math.ceil(len(seeds) / QUERY_BATCH))
    hits_df = candidates_df.mapInArrow(search_partition, schema).repartitionById(
        n_tasks, col("number").cast("int")
    )
    # Merging with the RDD API would make each executor keep a second set of Python workers.
    ranked_df = hits_df.mapInArrow(merge_hits, schema)
    hits = np.full((2, len(seeds), k), -1, np.int64)
    for batch_id, data in ranked_df.collect():
        hits[:, batch_id * QUERY_BATCH : (batch_id + 1) * QUERY_BATCH] = np.frombuffer(
            data, np.int64
        ).reshape(2, -1, k)
    ranked_df.rdd.cleanShuffleDependencies(blocking=True)
    seeds_broadcast.destroy()
    return hits


def _assign_hits_to_windows(
    seeds: pa.Table, hits: np.ndarray, window: int, sequence_ids: Iterator[int]
) -> tuple[pa.Table, int]:
    """Greedily fill windows in seed order, returning the cuts (``CUT_COLUMNS``) and the number of seeds packed.

    A seed is skipped unless its hits fill the window. Windows filled by a single document need no hits.
    """
    cuts = array("q")
    assigned = {-1}
    n_packed_seeds = 0

    def add_single_doc_windows(row_id: int, remaining: int) -> None:
        for tokens_left in range(remaining, window - 1, -window):
            cuts.extend((row_id, tokens_left, window, next(sequence_ids), 0))

    for seed, n_tokens, hit_rows, hit_tokens in zip(
        seeds["row"].to_pylist(), seeds["left"].to_pylist(), *hits
    ):
        if seed in assigned:
            continue
        window_cuts, capacity = [], window if n_tokens % window else 0
        available = (
            hit
            for hit in zip(hit_rows.tolist(), hit_tokens.tolist())
            if hit[0] != seed and hit[0] not in assigned
        )
        for row_id, remaining in chain([(seed, n_tokens % window)], available):
            if not capacity:
                break
            window_cuts.append(
                (row_id, remaining, min(remaining, capacity), window - capacity)
            )
            capacity -= min(remaining, capacity)
        if capacity:
            continue
        n_packed_seeds += 1
        assigned.update([seed], (cut[0] for cut in window_cuts))
        add_single_doc_windows(seed, n_tokens)
        sequence_id = next(sequence_ids)
        for row_id, remaining, length, offset in window_cuts:
            cuts.extend((row_id, remaining, length, sequence_id, offset))
            add_single_doc_windows(row_id, remaining - length)
    return (
        pa.table(list(np.reshape(cuts, (-1, len(CUT_COLUMNS))).T), CUT_COLUMNS),
        n_packed_seeds,
    )


def _select_next_seeds(
    texts_df: DataFrame, open_df: DataFrame, n_seeds: int, window: int
) -> DataFrame:
    """Select seeds from the open rows and materialize them, with their ``terms``, as a single file.

    Partially packed rows come first. Each shard supplies at most one seed per full window of remaining tokens.
    """

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            terms, doc_indices, _ = _postings(batch["text"])
            terms_by_doc = (np.sort(doc_indices << 32 | terms) & 0xFFFFFFFF).astype(
                np.int32
            )
            term_lists = pack_binary(
                terms_by_doc,
                lengths_to_offsets(np.bincount(doc_indices, minlength=len(batch))),
            )
            yield batch.drop_columns("text").append_column("terms", term_lists)

    by_shard = Window.partitionBy("shard")
    sort_cols = SEED_ORDER
    is_eligible = (
        row_number().over(by_shard.orderBy(*sort_cols))
        <= F.sum("left").over(by_shard) / window
    )
    selected_df = (
        open_df.withColumn("is_due", is_eligible)
        .filter("is_due")
        .orderBy(*sort_cols)
        .limit(n_seeds)
    )
    seeds_df = texts_df.join(broadcast(selected_df), "row").select(
        *sort_cols, "left", "text"
    )
    seeds_df = seeds_df.mapInArrow(
        extract_terms,
        "is_whole boolean, salt bigint, row bigint, left bigint, terms binary",
    )
    return materialize(
        seeds_df.repartition(1).sortWithinPartitions(*sort_cols), "seeds"
    )


def _fetch_seeds(seeds_df: DataFrame) -> tuple[pa.Table, str | None]:
    """Collect the seeds without their ``terms``, which grow with text size, and return the URI to stream those from.

    If Arrow cannot open the file, or Spark wrote several files, the URI is None and the terms are collected too.
    """
    try:
        (uri,) = seeds_df.inputFiles()
        _open_input_file(uri).close()
        seeds_df = seeds_df.drop("terms")
    except (pa.ArrowException, OSError, ValueError):
        uri = None
    return seeds_df.toArrow().sort_by([(name, "ascending") for name in SEED_ORDER]), uri


def _salt() -> Column:
    return shiftrightunsigned(xxhash64("row"), 32).alias("salt")


def _get_candidates(
    texts_df: DataFrame, open_df: DataFrame, seeds_df: DataFrame
) -> DataFrame:
    """Return ``(row, left, salt, text)`` for open rows, excluding partially packed seeds. Only ``left`` is joined."""
    excluded_df = broadcast(seeds_df.filter(~col("is_whole")).select("row"))
    df = texts_df.join(broadcast_if_small(open_df).select("row", "left"), "row").join(
        excluded_df, "row", "left_anti"
    )
    return df.select("row", "left", _salt(), "text")


def _plan_cuts_across_shards(
    df: DataFrame, n_rows: int, idf: Broadcast, mean_bytes: float, window: int
) -> DataFrame:
    """Plan all cuts (``CUT_COLUMNS``) for ``n_rows`` materialized rows of ``(row, shard, n_tokens, text)``."""
    spark = df.sparkSession
    texts_df = df.select("row", "text")
    sequence_ids = count()
    open_df = df.select(
        "row",
        "shard",
        _salt(),
        col("n_tokens").alias("left"),
        lit(True).alias("is_whole"),
    )
    open_df = materialize(open_df, "open-rows")
    n_open = n_rows
    cuts_by_round = []
    n_seeds = WAVE_SEEDS
    while True:
        with scratch_scope(spark):
            seeds_df = _select_next_seeds(texts_df, open_df, n_seeds, window)
            seeds, terms_uri = _fetch_seeds(seeds_df)
            if not len(seeds):
                break
            # One hit per token of the window guarantees that the first seed can be packed.
            k = min(max(WAVE_HITS, window) // len(seeds), n_open)
            hits = _search(
                _get_candidates(texts_df, open_df, seeds_df),
                seeds,
                k,
                idf,
                mean_bytes,
                terms_uri,
            )
        cuts, n_packed_seeds = _assign_hits_to_windows(
            seeds, hits, window, sequence_ids
        )
        del hits
        n_open -= pc.sum(pc.equal(cuts["left"], cuts["length"])).as_py()
        # A row's cuts are contiguous, so the last one gives its remaining tokens without a shuffle.
        cuts = cuts.append_column(
            "is_last", pa.array(np.diff(cuts["row"].to_numpy(), append=-1) != 0)
        )
        cuts = materialize(spark.createDataFrame(cuts), "cuts")
        cuts_by_round.append(cuts.select(CUT_COLUMNS))
        remaining_df = broadcast(
            cuts.filter("is_last").select(
                "row", (col("left") - col("length")).alias("rest")
            )
        )
        updated_cols = {
            "left": coalesce("rest", "left"),
            "is_whole": col("is_whole") & isnull("rest"),
        }
        open_df = (
            open_df.join(remaining_df, "row", "left")
            .withColumns(updated_cols)
            .drop("rest")
        )
        open_df = materialize(open_df.filter(col("left") > 0), "open-rows")
        # If most seeds ran out of hits, use fewer seeds in the next round so that each gets more hits.
        n_seeds = min(WAVE_SEEDS, max(2 * n_packed_seeds, len(seeds) // 2, 1))

    offset = F.sum("left").over(Window.partitionBy("shard").orderBy("row")) - col(
        "left"
    )
    tail_cuts_df = open_df.select(
        "row", "left", "left", col("shard") + next(sequence_ids), offset
    ).toDF(*CUT_COLUMNS)
    return reduce(lambda acc, cuts_df: acc.union(cuts_df), cuts_by_round, tail_cuts_df)


def _slice_token_ids(
    df: DataFrame,
    cuts_df: DataFrame,
    tokenizer: Broadcast,
    end_id: int,
    n_bytes: int,
    n_tasks: int,
) -> DataFrame:
    """Tokenize ``(row, doc_id, text)`` rows totalling ``n_bytes`` and slice them by ``cuts_df`` into ``PIECE_SCHEMA``.

    The result is evaluated under the caller's Arrow batch size, so texts are sent to Python in hash buckets of about
    ``PIECE_BYTES``.
    """
    n_buckets, encoder = n_tasks * math.ceil(n_bytes / (n_tasks * PIECE_BYTES)), None

    def group_by_bucket(input_df: DataFrame) -> GroupedData:
        bucket = pmod(xxhash64("row"), lit(n_buckets)).cast("int")
        return (
            input_df.withColumn("lot", bucket)
            .repartitionById(n_tasks, "lot")
            .groupBy("lot")
        )

    def apply_cuts(texts: pa.Table, cuts: pa.Table) -> pa.Table:
        nonlocal encoder
        # Reuse one encoder across a task's buckets so that they share its word cache.
        encoder = encoder or DocumentEncoder(tokenizer.value, end_id)
        ids, offsets = encoder.encode(texts["text"].combine_chunks())
        doc_idx = pc.index_in(cuts["row"], texts["row"]).to_numpy()
        remaining, length, sequence_id, offset = (
            cuts[name].to_numpy() for name in CUT_COLUMNS[1:]
        )
        n_tokens = np.diff(offsets)[doc_idx]
        columns = {
            "doc_id": texts["doc_id"].take(doc_idx),
            "start": n_tokens - remaining,
            "length": length,
            "doc_tokens": n_tokens,
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": pack_binary(
                ids[expand_ranges(offsets[doc_idx + 1] - remaining, length)],
                lengths_to_offsets(length),
            ),
        }
        return pa.table(columns)

    return (
        group_by_bucket(df.select("row", "doc_id", "text"))
        .cogroup(group_by_bucket(cuts_df))
        .applyInArrow(apply_cuts, PIECE_SCHEMA)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into pieces that fill sequences of ``window`` tokens.

    A piece holds ``length`` token ``ids`` (little-endian unsigned 32-bit integers), taken from position ``start`` of
    its document's ``doc_tokens`` and placed at ``offset`` in ``sequence_id``. Only a shard's last sequence can be
    partial. Every full sequence holds a seed and its nearest neighbours among the documents, across all shards, that
    were not yet fully packed. Sequence ids are not contiguous, and depend only on the data.

    Null and empty texts produce just ``end_id``. Every row is packed, including rows with null or duplicate ids.
    Ties between neighbours are broken by ``doc_id`` in a single-shard corpus, and by a hash otherwise. Other columns
    are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    n_docs, text_bytes = texts_df.agg(
        F.count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    total_bytes = text_bytes + ROW_BYTES * n_docs
    mean_bytes = max(text_bytes, 1) / max(n_docs, 1)
    with small_batches(spark):
        idf = _broadcast_idf(texts_df, n_docs)
        sorted_df = _partition_by_topic(texts_df, idf, n_docs, total_bytes, shard_bytes)

    def pack_shard(shard: pa.RecordBatch, encoder: DocumentEncoder) -> pa.RecordBatch:
        shard = shard.sort_by("doc_id")
        ids, offsets = encoder.encode(shard["text"])
        n_tokens = np.diff(offsets)
        index = IndexShard(shard["text"], idf.value, mean_bytes)
        doc_idx, start, length = np.array(
            list(fill_windows(index, n_tokens, window))
        ).T.copy()
        piece_offsets = lengths_to_offsets(length)
        columns = {
            "doc_id": shard["doc_id"].cast(pa.int64()).take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": n_tokens[doc_idx],
            "sequence_id": piece_offsets[:-1] // window,
            "offset": piece_offsets[:-1] % window,
            "ids": pack_binary(
                ids[expand_ranges(offsets[doc_idx] + start, length)], piece_offsets
            ),
        }
        return pa.record_batch(columns)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            yield pack_shard(
                pa.concat_batches(shard_batches),
                DocumentEncoder(tokenizer.value, end_id),
            )

    def assign_row_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(tokenizer.value, end_id)
        schema = pa.schema({"doc_id": "int64", "text": "string"})
        rows = (row for batch in pieces(batches, "text") for row in batch.to_pylist())
        for range_id, range_rows in groupby(rows, itemgetter("shard")):
            first_id = range_id << 32
            for _, shard_rows in chunk_by_size(
                range_rows, lambda row: ROW_BYTES + len(row["text"]), shard_bytes
            ):
                shard = pa.RecordBatch.from_pylist(list(shard_rows), schema)
                row_ids = first_id + np.arange(len(shard))
                n_tokens = np.diff(encoder.encode(shard["text"])[1])
                columns = [
                    *shard.columns,
                    row_ids,
                    np.full(len(shard), first_id),
                    n_tokens,
                ]
                yield pa.record_batch(
                    columns, [*schema.names, "row", "shard", "n_tokens"]
                )
                first_id += len(shard)

    if total_bytes <= shard_bytes:
        return sorted_df.mapInArrow(pack_partition, PIECE_SCHEMA)
    df = sorted_df.mapInArrow(
        assign_row_ids,
        "doc_id bigint, text string, row bigint, shard bigint, n_tokens bigint",
    )
    with small_batches(spark):
        df = materialize(df, "numbered-rows")
        cuts_df = _plan_cuts_across_shards(df, n_docs, idf, mean_bytes, window)
    return _slice_token_ids(
        df,
        cuts_df,
        tokenizer,
        end_id,
        total_bytes,
        math.ceil(2 * math.sqrt(total_bytes / shard_bytes)),
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, ids)`` rows.

    Sequences are padded to ``window`` unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(
            sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece.ids)
        ).alias("ids"),
    )
    padded_ids = rpad(
        "ids", lit(window * ID_TYPE.itemsize), lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences_df.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )
