"""Joins that handle key skew and minimize shuffling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from docloom.operators.sizing import (
    EXPANSION_FACTOR,
    broadcast_if_small,
    broadcast_limit,
    fits_broadcast,
    hash_join_if_small,
    get_shuffle_partitions,
)
from docloom.operators.sketches import approx_frequent_values
from docloom.scratch import materialize
from docloom.session import KEYS_PER_FILTER

# Keys with less than this fraction of the rows are not salted, which limits the hot key list to a few hundred.
# Adaptive query execution splits any partitions that are still skewed by less frequent keys.
MIN_HOT_KEY_FRACTION = 0.002

# Salt buckets are this many times smaller than a partition, because several may hash to the same partition.
OVERSPLIT_FACTOR = 4

# Maximum number of keys to push down to a source as a filter.
PUSHED_KEYS = 2000

# Target and maximum keys per Bloom filter word, giving false positive rates of about 1 in 200 and 1 in 6.
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 16

# Memory used by one Bloom filter word in a hash table.
WORD_BYTES = 64


def _compute_salt_counts(
    rows: DataFrame, key_hash: Column, n_partitions: int
) -> dict[int, int]:
    """Map the hash of each hot key (one that would fill at least half a partition) to its number of salt buckets."""
    min_fraction = max(0.5 / n_partitions, MIN_HOT_KEY_FRACTION)
    hot_keys = approx_frequent_values(
        rows, key_hash, min_fraction, tolerance=min_fraction / 4
    ).collect()
    return {
        key.value: math.ceil(
            OVERSPLIT_FACTOR * n_partitions * key.approx_count / key.total
        )
        for key in hot_keys
    }


def build_hot_key_condition(
    rows: DataFrame, n_partitions: int, *keys: str
) -> Column | None:
    """Return a predicate for keys of ``rows`` that would fill at least half a partition, or None if there are none."""
    salt_counts = _compute_salt_counts(rows, xxhash64(*keys), n_partitions)
    return xxhash64(*keys).isin(*salt_counts) if salt_counts else None


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    keys_like: DataFrame,
    least_partitions: int = 1,
) -> DataFrame:
    """Detect hot keys with a sketch, salt them in ``rows``, replicate their ``table`` rows per salt, and join."""
    key_hash = xxhash64(*keys)
    n_partitions = get_shuffle_partitions(rows.sparkSession)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if least_partitions > n_partitions:
            left = left.repartition(least_partitions, *on)
            right = right.repartition(least_partitions, *on)
        return left.join(right, on, how)

    salt_counts = _compute_salt_counts(
        keys_like, key_hash, max(n_partitions, least_partitions)
    )
    if not salt_counts:
        return join(rows, table, keys)
    salts_by_key = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    n_salts = when(key_hash.isin(*salt_counts), salts_by_key[key_hash]).otherwise(1)
    # Salting by partition ID also separates identical rows and, unlike a random salt, is stable across task retries.
    salted = rows.withColumn("_salt", pmod(spark_partition_id(), n_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    least_partitions: int = 1,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per join key. ``how`` is inner, left, left_semi or left_anti.

    ``table`` is broadcast if it fits the broadcast limit. If only ``rows`` fits, its keys are broadcast to filter
    ``table`` before the shuffle. If both sides are large, they are shuffled with their hot keys salted.

    ``keys_like`` replaces ``rows`` for hot key detection. Use it when a similar key distribution is cheaper to read.
    ``least_partitions`` sets a minimum number of shuffle partitions for joining two large sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    if fits_broadcast(rows):
        return rows.join(
            table.join(broadcast(rows.select(*keys).distinct()), keys, "left_semi"),
            keys,
            how,
        )
    table = hash_join_if_small(table, least_partitions=least_partitions)
    return _salted_join(
        rows,
        table,
        keys,
        how,
        rows if keys_like is None else keys_like,
        least_partitions,
    )


def fan_out_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, but allow multiple ``table`` rows per key, such as the terms of many searches."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return _salted_join(rows, table, list(on), how, rows)


def _with_key_hash(
    rows: DataFrame, on: Sequence[str], types: Sequence[str]
) -> DataFrame:
    """Add a ``_hash`` of the join key. It is null if any key column is null, since such rows never match."""
    key_cols = [
        col(column).try_cast(data_type)
        for column, data_type in zip(on, types, strict=True)
    ]
    all_non_null = reduce(
        lambda acc, condition: acc & condition, map(isnotnull, key_cols)
    )
    return rows.withColumn("_hash", when(all_non_null, xxhash64(*key_cols)))


def _bloom_mask() -> Column:
    """Return a mask of the four bits that ``_hash`` sets in its Bloom filter word."""
    positions = (
        shiftright("_hash", shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a table of 64-bit words, broadcast when the key set itself is too large."""

    words: DataFrame
    n_words: int
    types: Sequence[str]

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter | None":
        """Build a filter, or return None if ``keys`` fits the broadcast limit or the filter would exceed it."""
        max_words = broadcast_limit(keys.sparkSession) * EXPANSION_FACTOR // WORD_BYTES
        if (
            max_words < 1
            or fits_broadcast(keys)
            or (n_keys := keys.count()) > max_words * MOST_KEYS_PER_WORD
        ):
            return None
        n_words = min(n_keys // KEYS_PER_WORD + 1, max_words)
        types = [data_type for _, data_type in keys.dtypes]
        words = _with_key_hash(keys, keys.columns, types).groupBy(
            pmod("_hash", lit(n_words)).alias("_word")
        )
        return cls(
            materialize(words.agg(bit_or(_bloom_mask()).alias("_bits")), "key-filter"),
            n_words,
            types,
        )

    def matching(self, rows: DataFrame, *on: str) -> DataFrame:
        """Return the rows whose ``on`` columns pass the filter: all true matches plus some false positives."""
        return self._join(rows, on, "left_semi")

    def others(self, rows: DataFrame, *on: str) -> DataFrame:
        """Return the rows that the filter rejects, the complement of ``matching``."""
        return self._join(rows, on, "left_anti")

    def _join(self, rows: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        same_word = pmod("_hash", lit(self.n_words)) == col("_word")
        is_set = _bloom_mask().bitwiseAND(bitwise_not("_bits")) == 0
        return (
            _with_key_hash(rows, on, self.types)
            .join(broadcast(self.words), same_word & is_set, how)
            .drop("_hash")
        )


def bloom_prefilter(rows: DataFrame, table: DataFrame, *on: str) -> DataFrame:
    """Return a superset of the rows that match a materialized ``table``.

    Most non-matching rows are dropped if ``lookup_join`` would otherwise shuffle them.
    """
    if fits_broadcast(table):
        return rows
    if fits_broadcast(keys := table.select(*on)):
        return lookup_join(rows, keys, on, "left_semi").select(*rows.columns)
    return (
        key_filter.matching(rows, *on) if (key_filter := KeyFilter.of(keys)) else rows
    )


def _find_false_positives(
    rows: DataFrame, keys: DataFrame, key_filter: KeyFilter
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the false positive keys and rows: those that pass the filter but are not in ``keys``."""
    on = keys.columns
    candidate_keys = key_filter.matching(rows.select(*on), *on).distinct()
    fp_keys = materialize(
        candidate_keys.join(hash_join_if_small(keys), on, "left_anti"), "mistaken-keys"
    )
    fp_rows = lookup_join(
        bloom_prefilter(rows, fp_keys, *on), fp_keys, on, "left_semi"
    ).select(*rows.columns)
    return fp_keys, materialize(fp_rows, "spared-rows")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on the columns of ``keys``, which must be distinct and materialized.

    Only keys are shuffled, to find the Bloom filter's few false positives. Those rows are materialized, so each
    subsequent read of the result costs only a scan.
    """
    on, key_filter = keys.columns, KeyFilter.of(keys)
    if key_filter is None:
        return lookup_join(rows, keys, on, "left_anti").select(*rows.columns)
    _, fp_rows = _find_false_positives(rows, keys, key_filter)
    return key_filter.others(rows, *on).union(fp_rows)


def flag_matching_keys(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row matches ``keys``.

    ``keys`` must be distinct and materialized. The cost is comparable to ``anti_join_keys``.
    """
    on, key_filter = keys.columns, KeyFilter.of(keys)
    if key_filter is None:
        matched = rows.join(
            broadcast_if_small(keys).withColumn(flag_col, lit(True)), on, "left"
        )
        return matched.select(*rows.columns, isnotnull(flag_col).alias(flag_col))
    fp_keys, fp_rows = _find_false_positives(rows, keys, key_filter)
    matched = anti_join_keys(key_filter.matching(rows, *on), fp_keys)
    unmatched = key_filter.others(rows, *on).union(fp_rows)
    return matched.withColumn(flag_col, lit(True)).union(
        unmatched.withColumn(flag_col, lit(False))
    )


def collect_keys_if_small(keys: DataFrame) -> list[str | int] | None:
    """Collect a single column's sorted, distinct non-null values. Return None if there are over ``PUSHED_KEYS``."""
    values = [value for (value,) in keys.dropna().distinct().take(PUSHED_KEYS + 1)]
    return sorted(values) if len(values) <= PUSHED_KEYS else None


def build_key_predicate(column: str, keys: list[str | int] | None) -> Column:
    """Build a pushdown predicate that matches ``column`` against ``keys`` from ``collect_keys_if_small``.

    Databases can evaluate it with an index, and sorted Parquet files can skip pages. If there were too many keys
    to collect, it is true for all rows, so it is an optimization and does not replace a join. It is built as SQL
    because ``isin`` would make a JVM call for each key.
    """
    if not keys:
        return lit(keys is None)
    literals = (
        f"CAST(X'{key.encode().hex()}' AS STRING)" if isinstance(key, str) else str(key)
        for key in keys
    )
    return expr(
        " OR ".join(
            f"{column} IN ({', '.join(batch)})"
            for batch in batched(literals, KEYS_PER_FILTER)
        )
    )


def build_pushdown_filter(column: str, keys: DataFrame) -> Column:
    """Build a pushdown predicate from a single-column DataFrame of keys. See ``build_key_predicate``."""
    return build_key_predicate(column, collect_keys_if_small(keys))
