"""Approximate aggregations using fixed-size sketches, which are built per task and merged without shuffling rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# A single task merges all partial sketches, so the input to the larger sketches is coalesced to at most this many
# partitions. Each task then reads more of the input.
MAX_SKETCHES = 4096


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so that empty strings are counted."""
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), DISTINCT_SKETCH_BITS)


def approx_frequent_values(
    df: DataFrame, value: Column, share: float, tolerance: float
) -> DataFrame:
    """Return ``(value, approx_count, total)`` for values estimated to make up at least ``share`` of non-null values.

    The error of each count is less than ``tolerance`` times the total, regardless of row order.
    """
    n_counters = math.ceil(3.5 / tolerance)
    max_candidates = min(math.ceil(1 / (share - tolerance)), n_counters)
    sketch = call_function(
        "approx_top_k", "value", lit(max_candidates), lit(n_counters)
    )
    values = (
        df.select(value.alias("value"))
        .filter(col("value").isNotNull())
        .coalesce(MAX_SKETCHES)
    )
    summary = values.agg(sketch.alias("top"), count("*").alias("total"))
    candidates = summary.select(inline("top").alias("value", "approx_count"), "total")
    return candidates.filter(col("approx_count") >= share * col("total"))


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(keys, percentile, n_values, value)``. Values are taken from the group, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = (
        df.filter(value.isNotNull())
        .coalesce(MAX_SKETCHES)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            percentile_approx(value, fractions, PERCENTILE_ACCURACY).alias("found"),
        )
    )
    pairs = explode(map_from_arrays(lit(list(percentiles)), "found")).alias(
        "percentile", "value"
    )
    return summary.select(*keys, "n_values", pairs).select(
        *keys, "percentile", "n_values", "value"
    )
