"""Streaming jobs that process documents from raw bulk lines and load log entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode_outer,
    lit,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from docloom.functions.ratings import valid_rating_or_null
from docloom.jobs.search_index import IncrementalTextIndex
from docloom.model import INDEX_NAME
from docloom.operators import indexing
from docloom.operators.analysis import Analyzer
from docloom.operators.joins import lookup_join, build_pushdown_filter
from docloom.operators.search import match_all_terms, word_terms
from docloom.operators.versions import current_entries
from docloom.scratch import materialize
from docloom.session import run_concurrently
from docloom.sinks.batches import BATCH_NO
from docloom.sinks.bulk_target import BulkTarget
from docloom.streaming.job import StreamJob


class BulkIngest(StreamJob):
    """Loads bulk lines as they arrive. The result holds the outcome of each document line."""

    source = "bulk_lines"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.target = BulkTarget(spark, f"{self.path}/{INDEX_NAME}")
        self.tables.append(self.target.table)

    def process(self, batch: DataFrame, token: str) -> None:
        self.target.load(batch, token)

    def result(self) -> DataFrame:
        return self.target.outcomes()


class IndexRefresh(StreamJob):
    """Maintains the index postings for each film's latest entry."""

    source = "loaded_movies"

    def __init__(self, spark: SparkSession, path: str, stop_words: DataFrame):
        super().__init__(spark, path)
        self.index = IncrementalTextIndex(spark, f"{self.path}/postings", stop_words)
        self.tables.append(self.index.table)

    def process(self, batch: DataFrame, token: str) -> None:
        self.index.update(batch, token)

    def result(self) -> DataFrame:
        return self.index.postings().drop("positions")


class GenreCounts(StreamJob):
    """Maintains the film count and mean rating per genre. A newer entry retracts the film's previous contribution.

    Ratings are summed as decimals so that retractions introduce no floating-point error.
    """

    source = "loaded_movies"
    columns = ("id", "entry_id", "genre", "imdb_rating")

    _EXACT = "decimal(38,20)"
    _COUNTED = {
        "id": "string",
        "entry_id": "bigint",
        "genre": "array<string>",
        "imdb_rating": "double",
    }
    _COUNTS = {
        "genre": "string",
        "n_films": "bigint",
        "n_rated": "bigint",
        "rating_sum": _EXACT,
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._counted = self._table(
            "counted_entries", self._COUNTED, current_entries, sought=["id"]
        )
        self._counts = self._table("counts", self._COUNTS, self._add_up)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("genre").agg(
            *(F.sum(name).alias(name) for name in ("n_films", "n_rated", "rating_sum"))
        )

    def _contribution(self, entries: DataFrame, sign: int) -> DataFrame:
        rating = valid_rating_or_null(col("imdb_rating"))
        return entries.select(
            explode_outer(array_distinct(array_compact("genre"))).alias("genre"),
            lit(sign).alias("n_films"),
            when(rating.isNull(), 0).otherwise(sign).alias("n_rated"),
            zeroifnull(rating * sign).cast(self._EXACT).alias("rating_sum"),
        )

    def process(self, batch: DataFrame, token: str) -> None:
        ids = batch.select("id").distinct()
        existing = (
            self._counted.read().drop(BATCH_NO).filter(build_pushdown_filter("id", ids))
        )
        previous = materialize(
            current_entries(lookup_join(existing, ids, "id", "left_semi")),
            "counted-before",
        )
        latest = current_entries(previous.unionByName(batch))
        delta = self._add_up(
            self._contribution(latest, 1).unionByName(self._contribution(previous, -1))
        )
        run_concurrently(
            self.spark,
            lambda: self._counts.append(delta, token),
            lambda: self._counted.append(latest, token),
        )

    def result(self) -> DataFrame:
        mean_rating = try_divide(col("rating_sum").cast("double"), "n_rated").alias(
            "mean_rating"
        )
        return (
            self._counts.merged()
            .filter(col("n_films") > 0)
            .select("genre", "n_films", "n_rated", mean_rating)
        )


class SearchAlerts(StreamJob):
    """Produces one alert per word search and film, based on the film's earliest matching entry."""

    source = "loaded_movies"

    _ALERTS = {
        "search_id": "bigint",
        "id": "string",
        "first_entry_id": "bigint",
        "first_loaded_at": "timestamp",
        "n_entries": "bigint",
    }

    def __init__(
        self, spark: SparkSession, path: str, searches: DataFrame, stop_words: DataFrame
    ):
        super().__init__(spark, path)
        self._stop_words = stop_words
        self._terms = word_terms(searches, stop_words)
        self._alerts = self._table("alerts", self._ALERTS, self._earliest)

    @staticmethod
    def _earliest(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy("search_id", "id").agg(
            F.min("first_entry_id").alias("first_entry_id"),
            min_by("first_loaded_at", "first_entry_id").alias("first_loaded_at"),
            F.sum("n_entries").alias("n_entries"),
        )

    def process(self, batch: DataFrame, token: str) -> None:
        entry_keys = ("entry_id", "id", "loaded_at")
        analyzer = Analyzer.of(
            indexing.extract_document_texts(batch), self._stop_words
        ).narrowed_to(self._terms)
        occurrences = indexing.filter_by_terms(
            indexing.extract_term_occurrences(batch, analyzer, keys=entry_keys),
            self._terms,
        )
        alerts = match_all_terms(
            indexing.compute_term_frequencies(occurrences), self._terms, entry_keys
        ).select(
            "search_id",
            "id",
            col("entry_id").alias("first_entry_id"),
            col("loaded_at").alias("first_loaded_at"),
            lit(1).alias("n_entries"),
        )
        self._alerts.append(self._earliest(alerts), token)

    def result(self) -> DataFrame:
        return self._alerts.merged()
