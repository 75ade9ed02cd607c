"""Score each document's likelihood under a recurrent language model trained on the corpus itself.

The network predicts symbols: the most frequent words each have their own, and all other words map to classes of
similar spelling. Within a class, word probabilities follow add-one smoothed corpus counts, with one extra count
shared by all unknown words. The vocabulary is therefore unbounded and stays distributed; only its head (the most
frequent words) is broadcast.

Training is a single epoch, split into rounds. In each round, every task trains the current weights on its own
shard, and the resulting weights are averaged (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    pmod,
    posexplode,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from docloom.llm.batches import (
    pack_binary,
    pieces,
    small_batches,
    sum_segments,
    unpack_binary,
)
from docloom.llm.corpus import materialize_and_clean_up, text_or_empty
from docloom.llm.gru import Gru
from docloom.llm.shards import chunk_by_size
from docloom.llm.words import HASH_MULTIPLIER, Words
from docloom.operators.graph import assign_node_ids
from docloom.operators.joins import lookup_join
from docloom.operators.sizing import repartition_small_input
from docloom.scratch import materialize

# The network has WORD_SYMBOLS symbols for individual words, plus 2 ** SPELLING_BITS classes for all other words.
WORD_SYMBOLS = 1024
SPELLING_BITS = 10
SYMBOL_TYPE = np.dtype("<u2")

# Maximum number of word counts to broadcast. This keeps all hot keys out of the join for the remaining words.
MAX_FREQUENT_WORDS = 1 << 19

# Round boundaries as cumulative fractions of the training documents, and the learning rate at each boundary. Early
# rounds are short because the per-task weights diverge fastest while the model is far from convergence.
ROUND_BOUNDS = (0.0, 0.05, 0.2, 0.5, 1.0)
LEARNING_RATES = (0.03, 0.02, 0.012, 0.006, 0.001)

# Target number of symbols per training task, subject to a limit of MAX_SHARDS tasks.
SHARD_SYMBOLS = 1_000_000
MAX_SHARDS = 8192

# Bytes of symbol data that a task holds in memory at once.
CHUNK_BYTES = 10 * 1024 * 1024

ENCODED_COLUMNS = "n_tokens bigint, n_known bigint, log_counts double, log_symbol_counts double, symbols binary, tail array<bigint>"


def _compute_spelling_classes(words: pa.Array) -> np.ndarray:
    """Hash each word's first byte and last two bytes to a class. These hint at its language, suffix and punctuation."""
    data, offsets = unpack_binary(words)
    data = np.append(data, np.zeros(2, np.uint8))
    lengths = np.diff(offsets)
    packed = np.zeros(len(words), np.uint64)
    for positions, min_length in (
        (offsets[:-1], 1),
        (offsets[1:] - 2, 2),
        (offsets[1:] - 1, 1),
    ):
        packed = packed << np.uint64(8) | data[positions] * (lengths >= min_length)
    return (packed * HASH_MULTIPLIER >> np.uint64(64 - SPELLING_BITS)).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = Words.of(batch["text"]).terminated()
        counts = np.bincount(words.indices, minlength=len(words.distinct))
        columns = {
            "word": words.hashes().view(np.int64),
            "spelling": _compute_spelling_classes(words.distinct),
            "n": counts,
        }
        yield pa.record_batch(columns).filter(counts > 0)


@dataclass(frozen=True)
class Lexicon:
    """A bounded-size vocabulary summary: totals, the most frequent words (``head``) and the word-to-symbol mapping."""

    n_tokens: int
    n_distinct: int
    head: pd.DataFrame
    spelling_symbols: np.ndarray
    symbol_counts: np.ndarray
    end_symbol: int

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return each text's symbols, its partial scores from head words, and its remaining words as ``tail``."""
        words = Words.of(texts).terminated()
        hashes = words.hashes().view(np.int64)
        head_entries = self.head.reindex(hashes, fill_value=-1)
        counts = head_entries["n"].to_numpy()
        word_symbols = head_entries["symbol"].to_numpy()
        symbols = np.where(
            word_symbols < 0,
            self.spelling_symbols[_compute_spelling_classes(words.distinct)],
            word_symbols,
        )
        log_counts = np.log10(np.maximum(counts, 0) + 1)
        in_tail = (counts < 0)[words.indices]

        def sum_per_text(values: np.ndarray, dtype: type) -> np.ndarray:
            return sum_segments(values[words.indices], words.offsets, dtype)

        tail_offsets = np.searchsorted(np.flatnonzero(in_tail), words.offsets)
        return {
            "n_tokens": words.lengths,
            "n_known": sum_per_text(counts > 0, np.int64),
            "log_counts": sum_per_text(log_counts, np.float64),
            "log_symbol_counts": sum_per_text(
                np.log10(self.symbol_counts)[symbols], np.float64
            ),
            "symbols": pack_binary(
                symbols.astype(SYMBOL_TYPE)[words.indices], words.offsets
            ),
            "tail": pa.ListArray.from_arrays(
                tail_offsets, hashes[words.indices[in_tail]]
            ),
        }


def _build_lexicon(vocab_df: DataFrame, head_words: int) -> Lexicon:
    """Aggregate ``(word, spelling, n)`` by spelling and a few hundred frequency buckets, and collect the top buckets."""
    freq_bucket = floor(4 * log2("n"))
    bucket_stats = vocab_df.groupBy("spelling", freq_bucket.alias("level"))
    bucket_stats = (
        bucket_stats.agg(count("*").alias("words"), F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    cumulative_words = (
        bucket_stats.groupby("level")["words"]
        .sum()
        .sort_index(ascending=False)
        .cumsum()
    )
    cutoff_bucket = int(
        max(cumulative_words.index[cumulative_words > head_words], default=-1)
    )
    head = (
        vocab_df.where(freq_bucket > cutoff_bucket)
        .toArrow()
        .to_pandas()
        .set_index("word")
    )

    end_token = Words.of(pa.array([""])).terminated()
    end_hash = int(end_token.hashes().view(np.int64)[-1])
    if end_hash not in head.index:
        n_end_tokens = (
            vocab_df.where(col("word") == end_hash)
            .agg(zeroifnull(F.sum("n")))
            .first()[0]
        )
        head.loc[end_hash] = {
            "spelling": _compute_spelling_classes(end_token.distinct)[-1],
            "n": n_end_tokens,
        }
    head = head.assign(is_end=head.index == end_hash).sort_values(
        ["is_end", "n", "word"], ascending=False
    )
    top_words = head.iloc[:WORD_SYMBOLS]

    spelling_counts = np.ones(1 << SPELLING_BITS, np.int64)
    np.add.at(
        spelling_counts,
        bucket_stats["spelling"].to_numpy(),
        (bucket_stats["n"] + bucket_stats["words"]).to_numpy(),
    )
    np.subtract.at(
        spelling_counts,
        top_words["spelling"].to_numpy(),
        (top_words["n"] + (top_words["n"] > 0)).to_numpy(),
    )
    counts = np.concatenate([top_words["n"].to_numpy() + 1, spelling_counts])
    symbols = np.argsort(np.argsort(-counts, kind="stable"))
    head = head[["n"]].assign(
        symbol=np.concatenate(
            [symbols[: len(top_words)], np.full(len(head) - len(top_words), -1)]
        )
    )
    totals = int(bucket_stats["n"].sum()), int(bucket_stats["words"].sum())
    return Lexicon(
        *totals, head, symbols[len(top_words) :], np.sort(counts)[::-1], int(symbols[0])
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sub_batches = pieces(batches, "symbols", CHUNK_BYTES // 8)
    return (
        pa.concat_batches(list(chunk))
        for _, chunk in chunk_by_size(
            sub_batches, lambda batch: batch.nbytes, CHUNK_BYTES
        )
    )


def _train_round(
    model: Gru, round_df: DataFrame, n_symbols: float, lr_range: tuple[float, float]
) -> Gru:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model, n_seen = model, 0
        for chunk in _coalesce_batches(batches):
            stream = unpack_binary(chunk["symbols"], SYMBOL_TYPE)[0]
            local_model = local_model.trained(stream, lr_range)
            n_seen = n_seen + len(stream)
        if n_seen:
            yield pa.record_batch(
                {"n_seen": [n_seen], "weights": [local_model.vector()]}
            )

    n_shards = min(max(math.ceil(n_symbols / SHARD_SYMBOLS), 1), MAX_SHARDS)
    shard_id = pmod(xxhash64("draw"), lit(n_shards)).cast("int")
    sharded_df = (
        round_df.select("draw", "symbols")
        .repartitionById(n_shards, shard_id)
        .sortWithinPartitions("draw", "symbols")
    )
    local_models_df = sharded_df.mapInArrow(
        train_partition, "n_seen bigint, weights array<float>"
    )
    weighted_mean = F.sum(col("weight").cast("double") * col("n_seen")) / F.sum(
        "n_seen"
    )
    weights_df = local_models_df.select(
        "n_seen", posexplode("weights").alias("place", "weight")
    )
    means = weights_df.groupBy("place").agg(weighted_mean.alias("mean")).toArrow()
    params = model.vector()
    params[means["place"].to_numpy()] = means["mean"].to_numpy()
    return model.with_vector(params)


def _train_and_score(
    texts_df: DataFrame, hidden_size: int, head_words: int
) -> DataFrame:
    train_df = texts_df.where(~col("held_out")).select("text")
    counts_df = train_df.mapInArrow(_count_words, "word bigint, spelling int, n bigint")
    vocab_df = materialize(
        counts_df.groupBy("word", "spelling").agg(F.sum("n").alias("n")), "vocabulary"
    )
    lexicon = _build_lexicon(vocab_df, head_words)
    broadcast_lexicon = texts_df.sparkSession.sparkContext.broadcast(vars(lexicon))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            passthrough_cols = {
                name: batch[name] for name in ("doc_id", "held_out", "draw")
            }
            yield pa.record_batch(
                passthrough_cols
                | Lexicon(**broadcast_lexicon.value).encode(batch["text"])
            )

    encoded_df = assign_node_ids(
        texts_df.mapInArrow(
            encode_partition,
            f"doc_id bigint, held_out boolean, draw double, {ENCODED_COLUMNS}",
        )
    )

    model = Gru.untrained(lexicon.symbol_counts, lexicon.end_symbol, hidden_size)
    for (low, high), lr_range in zip(
        pairwise(ROUND_BOUNDS), pairwise(LEARNING_RATES), strict=True
    ):
        round_df = encoded_df.where(
            ~col("held_out") & (col("draw") >= low) & (col("draw") < high)
        )
        model = _train_round(model, round_df, (high - low) * lexicon.n_tokens, lr_range)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            log_p = model.log_likelihoods(
                *unpack_binary(chunk["symbols"], SYMBOL_TYPE)
            ) / math.log(10)
            yield chunk.drop_columns("symbols").append_column(
                "log_symbols", pa.array(log_p)
            )

    features_df = encoded_df.drop("tail", "draw")
    scored_df = repartition_small_input(features_df).mapInArrow(
        score_partition,
        f"{features_df.drop('symbols').schema.toDDL()}, log_symbols double",
    )
    tail_words_df = lookup_join(
        encoded_df.select("node", explode("tail").alias("word")),
        vocab_df.select("word", "n"),
        "word",
    )
    tail_stats_df = tail_words_df.groupBy("node").agg(
        count("*").alias("n_tail"), F.sum(log10(col("n") + 1)).alias("log_tail")
    )
    log_counts = col("log_counts") + zeroifnull("log_tail")
    return scored_df.join(tail_stats_df, "node", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + zeroifnull("n_tail")).alias("n_known"),
        lit(lexicon.n_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - col("n_tokens") * math.log10(lexicon.n_tokens + lexicon.n_distinct + 1)
        ).alias("base_score"),
        (col("log_symbols") + log_counts - col("log_symbol_counts")).alias("score"),
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    hidden_size: int = 16,
    head_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train a model with ``hidden_size`` units on all documents that are not ``held_out``, then score every row.

    ``n_tokens`` counts a text's words, with ASCII letters lowercased, plus one end token. ``n_known`` counts those
    that occur among the ``train_tokens``; words are identified by a 64-bit hash. ``score`` is the log10 probability
    of the whole text, and ``base_score`` is the same under an add-one smoothed unigram baseline.

    Null and empty texts consist of the end token only. Rows where ``held_out`` is null are used for training, and
    duplicate rows are each counted and returned. If there are no training rows, the untrained model is used for
    scoring. Other columns are ignored, and empty input returns an empty result.
    """
    texts_df = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(held_out, lit(False)).alias("held_out"),
        (shiftrightunsigned(xxhash64("doc_id", text_or_empty()), 11) / 2**53).alias(
            "draw"
        ),
        text_or_empty().alias("text"),
    )
    with small_batches(docs.sparkSession):
        return materialize_and_clean_up(
            docs.sparkSession,
            "scores",
            lambda: _train_and_score(
                repartition_small_input(texts_df), hidden_size, head_words
            ),
        )
