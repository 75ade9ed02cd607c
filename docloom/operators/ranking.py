"""Select the latest or top-k rows per group. Rows are reduced map-side first, so large groups add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, plus any ``extra_aggs`` computed over the group."""
    latest_cols = [
        max_by(column, version).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*latest_cols, *extra_aggs)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with their one-based rank as ``place``.

    Spark optimizes a filter on ``row_number`` into a per-group limit both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
