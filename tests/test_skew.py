"""Skew-handling operators match standard joins and window functions while keeping partitions balanced."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    md5,
    repeat,
    row_number,
    signum,
    spark_partition_id,
    struct,
    when,
)

from docloom.operators.indexing import build_postings
from docloom.operators.joins import fan_out_join, lookup_join
from docloom.operators.ordered import (
    SLICE,
    OrderedRows,
    count_before,
    max_before,
    next_row,
    previous_row,
)
from docloom.operators.sizing import (
    BROADCAST_LIMIT_SETTING,
    EXPANSION_FACTOR,
    estimate_size_bytes,
    fits_broadcast,
)
from docloom.scratch import materialize
from tests.support import assert_rows, collect_rows, settings_changed

PARTITIONS = 16
N_ROWS = 9600


@pytest.fixture
def skewed(spark, as_if_huge):
    """Yield a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    value = when(col("id") % 5 > 0, F.hash("id"))
    with settings_changed(spark, {"spark.sql.shuffle.partitions": str(PARTITIONS)}):
        yield spark.range(N_ROWS, numPartitions=32).select(
            "id", key.alias("key"), value.alias("value")
        )


def max_partition_fraction(df: DataFrame, partition_col) -> float:
    return df.groupBy(partition_col).count().agg(F.max("count")).first()[0] / N_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("within_limit", ["both", "rows", "neither"])
def test_lookup_join_matches_standard_join(spark, skewed, how, within_limit):
    lookup_df = spark.range(0, 100_000, 2).select(
        col("id").alias("key"), md5(F.bin("id")).alias("name")
    )
    limit = {
        "both": estimate_size_bytes(lookup_df),
        "rows": estimate_size_bytes(skewed),
        "neither": -1,
    }[within_limit]
    with settings_changed(
        spark, {BROADCAST_LIMIT_SETTING: str(EXPANSION_FACTOR * limit)}
    ):
        assert_rows(
            lookup_join(skewed, lookup_df, "key", how),
            collect_rows(skewed.join(lookup_df, "key", how)),
        )


def test_table_is_not_broadcast_when_only_compressed_size_fits_limit(spark):
    df = materialize(
        spark.range(2000).withColumn("name", repeat(lit("a"), 100)), "repetitive"
    )
    with settings_changed(
        spark, {BROADCAST_LIMIT_SETTING: str(4 * estimate_size_bytes(df))}
    ):
        assert not fits_broadcast(df)


def test_fan_out_join_matches_standard_join(spark, skewed):
    lookup_df = spark.range(60).select(
        (col("id") % 20).alias("key"), col("id").alias("search")
    )
    assert_rows(
        fan_out_join(skewed, lookup_df, ["key"]),
        collect_rows(skewed.join(lookup_df, "key")),
    )


def test_build_postings_scales_linearly_for_highly_repeated_term(spark):
    occurrences = spark.range(300_000).select(
        col("id").alias("pos"), F.bin(signum("id")).alias("term")
    )
    assert_rows(
        build_postings(occurrences),
        [("0", 1, [0]), ("1", 299_999, [*range(1, 300_000)])],
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).toDF("key")
    assert (
        max_partition_fraction(
            skewed.join(lookup_df, "key", "left"), spark_partition_id()
        )
        > 1 / 3
    )
    assert (
        max_partition_fraction(
            lookup_join(skewed, lookup_df, "key", "left"), spark_partition_id()
        )
        < 2.5 / PARTITIONS
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_ordered_scan_matches_window_functions_with_balanced_partitions(skewed, keys):
    ordered = OrderedRows.of(skewed, ["id"], keys)
    scanned = ordered.scan(
        before=previous_row("value"),
        after=next_row("value"),
        place=count_before(),
        high=max_before(col("value")),
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected = skewed.select(
        "*",
        lag(struct("value")).over(window).alias("before"),
        lead(struct("value")).over(window).alias("after"),
        (row_number().over(window) - 1).alias("place"),
        F.max("value")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("high"),
    )
    assert_rows(scanned.rows, collect_rows(expected))
    assert max_partition_fraction(ordered.sliced, SLICE) < 2 / PARTITIONS
