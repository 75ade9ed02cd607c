"""Graph analytics on the credits that link films and people."""

from pyspark.sql import DataFrame, SparkSession

from docloom.operators.credits import (
    find_duplicate_people,
    find_film_components,
    compute_popularity,
)
from docloom.sources.catalog import read_catalog

__all__ = ["credit_components", "credit_rank", "namesake_clusters"]


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of films linked by shared people. Each can be migrated or rebuilt independently."""
    return find_film_components(read_catalog(spark, data_dir))


def namesake_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate people: different ids that share a name and are connected through films."""
    return find_duplicate_people(read_catalog(spark, data_dir))


def credit_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Compute a popularity score for each film and person with a credit, for boosting search results."""
    return compute_popularity(read_catalog(spark, data_dir), iterations)
