"""Machine learning on catalog text: genre and rating prediction, topic modeling and synonym discovery."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    when,
)

from docloom.functions.ratings import MAX_RATING, MIN_RATING, valid_rating_or_null
from docloom.functions.times import timestamp_literal
from docloom.model import PROSE_FIELDS
from docloom.operators.analysis import Analyzer, empty_stop_words
from docloom.operators.films import films_with_genres
from docloom.operators.indexing import extract_film_texts, extract_term_occurrences
from docloom.operators.prediction import (
    label_weights,
    predict_labels,
    predict_missing_values,
    with_bias,
)
from docloom.operators.sizing import broadcast_if_small
from docloom.operators.synonyms import find_similar_terms, build_context_vectors
from docloom.operators.topics import discover_topics
from docloom.scratch import materialize
from docloom.session import run_concurrently
from docloom.sources.catalog import Catalog, read_catalog
from docloom.sources.tables import read_table

__all__ = [
    "description_topics",
    "genre_suggestion",
    "learned_synonyms",
    "rating_estimate",
]

TRAINING_END = datetime(2023, 1, 1, tzinfo=UTC)


def _build_word_features(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Build features from title and description stems. Stop words are kept, as the models learn to ignore them."""
    analyzer = Analyzer.of(extract_film_texts(catalog), empty_stop_words(spark))
    stems = extract_term_occurrences(catalog.film_work, analyzer, PROSE_FIELDS)
    return with_bias(
        stems.select("id", col("term").alias("feature")).distinct(), catalog.film_work
    )


def _load_description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    films = read_table(spark, data_dir, "film_work")
    analyzer = Analyzer.of(
        films.select(col("description").alias("text")),
        read_table(spark, data_dir, "stop_words"),
    )
    return extract_term_occurrences(films, analyzer, ["description"]).select(
        "id", "pos", "term"
    )


def genre_suggestion(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on labeled films last updated before ``training_end`` and predict a genre for each remaining film.

    ``correct`` compares the prediction with the film's actual genres, which are held out from the model.
    """
    catalog = read_catalog(spark, data_dir)
    is_training = col("genres").isNotNull() & coalesce(
        col("updated_at") < timestamp_literal(training_end), lit(False)
    )
    films, features = run_concurrently(
        spark,
        lambda: materialize(
            films_with_genres(catalog).select(
                "id", "genres", is_training.alias("is_example")
            ),
            "films",
        ),
        lambda: materialize(_build_word_features(spark, catalog), "features"),
    )

    weights = label_weights(
        features, films.filter("is_example").select("id", col("genres").alias("labels"))
    )
    films_to_score = films.filter(~col("is_example"))
    predictions = predict_labels(
        features.join(
            broadcast_if_small(films_to_score.select("id")), "id", "left_semi"
        ),
        weights,
    )
    return films_to_score.join(predictions, "id").select(
        "id",
        col("genres").isNotNull().alias("has_genre"),
        col("label").alias("suggested_genre"),
        "confidence",
        array_contains("genres", col("label")).alias("correct"),
    )


def rating_estimate(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on the words and genres of rated films last updated before ``training_end``; predict the other ratings."""
    catalog = read_catalog(spark, data_dir)
    genres = films_with_genres(catalog).select("id", explode("genres").alias("genre"))
    features = _build_word_features(spark, catalog).union(
        genres.select("id", concat(lit("genre "), "genre"))
    )

    known_rating = valid_rating_or_null(col("rating"))
    labels = catalog.film_work.select(
        "id",
        when(col("updated_at") < timestamp_literal(training_end), known_rating).alias(
            "value"
        ),
    )
    clamped_estimate = least(greatest("estimate", lit(MIN_RATING)), lit(MAX_RATING))
    predictions = predict_missing_values(features, labels).join(catalog.film_work, "id")
    return predictions.select(
        "id",
        known_rating.alias("known_rating"),
        clamped_estimate.alias("estimated_rating"),
    )


def description_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 32
) -> DataFrame:
    """Return each film's description topic and that topic's terms, or nulls if the description has no terms."""
    topics = discover_topics(_load_description_terms(spark, data_dir), n_topics)
    return (
        read_table(spark, data_dir, "film_work").select("id").join(topics, "id", "left")
    )


def learned_synonyms(
    spark: SparkSession, data_dir: str, k: int = 5, min_similarity: float = 0.4
) -> DataFrame:
    """For each indexed description term, find up to ``k`` terms used in similar contexts, for query expansion."""
    return find_similar_terms(
        build_context_vectors(_load_description_terms(spark, data_dir)),
        k,
        min_similarity,
    )
