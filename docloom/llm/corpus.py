"""Shared helpers for document operators: text access, row keys and materialization of results.

A document table has ``doc_id`` and ``text`` columns. Both are nullable, ids and whole rows may be duplicated,
and any other columns may be present.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, xxhash64

from docloom.operators.joins import lookup_join
from docloom.operators.ranking import top_k_per_group
from docloom.scratch import materialize, scratch_folder, scratch_scope, write_table

# The characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> Column:
    """Build the join key for per-document decisions. It still joins and distinguishes texts when the id is null."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``. Nesting the input columns in a struct avoids name collisions with internal columns."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by their per-row ``(key, kept)`` decisions, keeping at most one row per key.

    Only dropped and duplicate keys are joined, so the texts are not shuffled as long as those keys can be broadcast.
    """
    by_key = decisions.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    dropped_or_duplicated = materialize(
        by_key.filter(~col("kept") | (col("n_rows") > 1)), "exceptions"
    )
    rows = lookup_join(
        to_keyed_rows(docs),
        dropped_or_duplicated.select("key"),
        "key",
        "left_anti",
        keys_like=decisions,
    )
    duplicate_keys = dropped_or_duplicated.filter("kept").select("key")
    if not duplicate_keys.isEmpty():
        duplicates = lookup_join(
            to_keyed_rows(docs), duplicate_keys, "key", "left_semi", keys_like=decisions
        )
        rows = rows.union(
            top_k_per_group(
                duplicates, ["key"], [xxhash64(col("row").cast("string"))], 1
            ).drop("place")
        )
    return rows.select("row.*")


def materialize_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables to free disk space."""
    path = scratch_folder(spark, label)
    with scratch_scope(spark):
        return write_table(compute(), path)
