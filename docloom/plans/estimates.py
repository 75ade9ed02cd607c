"""Approximate, sketch-based statistics for sizing and tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hll_sketch_estimate, lit

from docloom.model import KEYWORD_FIELDS, LISTED_ROLES, TEXT_FIELDS
from docloom.operators import indexing
from docloom.operators.analysis import Analyzer
from docloom.operators.edits import commit_lag
from docloom.operators.facets import estimate_distinct_people
from docloom.operators.films import build_documents
from docloom.operators.sketches import (
    distinct_sketch,
    approx_frequent_values,
    approx_percentiles,
)
from docloom.sources.catalog import read_catalog
from docloom.sources.tables import read_table

__all__ = [
    "approx_commit_lag",
    "approx_field_cardinality",
    "approx_hot_people",
    "approx_people_per_genre",
]


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact occurrence count and approximate number of distinct terms or values per index field."""
    catalog = read_catalog(spark, data_dir)
    documents = build_documents(catalog)
    analyzer = Analyzer.of(
        indexing.extract_catalog_texts(catalog),
        read_table(spark, data_dir, "stop_words"),
    )

    def compute_field_stats(kind: str, entries: DataFrame, value_col: str) -> DataFrame:
        return entries.groupBy(lit(kind).alias("kind"), "field").agg(
            count("*").alias("n_occurrences"),
            hll_sketch_estimate(distinct_sketch(value_col)).alias("approx_distinct"),
        )

    text_stats = compute_field_stats(
        "text", indexing.extract_term_occurrences(documents, analyzer), "term"
    )
    keyword_stats = compute_field_stats(
        "keyword", indexing.build_keyword_entries(documents), "value"
    )
    return indexing.fill_missing_fields(
        text_stats.union(keyword_stats),
        {"text": TEXT_FIELDS, "keyword": KEYWORD_FIELDS},
    )


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors, writers and directors in each genre, per role and overall."""
    return estimate_distinct_people(read_catalog(spark, data_dir), LISTED_ROLES)


def approx_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between row timestamps and commits, to size the polling lookback window."""
    edits = read_table(spark, data_dir, "catalog_edits").select(
        "edit_id", "entity", commit_lag().alias("lag")
    )
    lag_percentiles = approx_percentiles(
        edits.distinct(), ["entity"], col("lag"), (50, 90, 95, 99)
    )
    return lag_percentiles.withColumnsRenamed(
        {"n_values": "n_edits", "value": "lag_micros"}
    )


def approx_hot_people(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: people with so many credits that a single edit rebuilds much of the index.

    Includes everyone with at least ``min_share`` of all credits and no one below half that threshold.
    """
    credits = read_table(spark, data_dir, "person_film_work")
    heavy_hitters = approx_frequent_values(
        credits, col("person_id"), share=0.75 * min_share, tolerance=0.25 * min_share
    )
    return heavy_hitters.toDF("person_id", "approx_links", "total_links")
