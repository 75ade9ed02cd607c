"""Text analysis stages, each producing a table for the whole catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from docloom.functions.english import english_stem
from docloom.functions.russian import CYRILLIC_LETTER, russian_stem
from docloom.operators.analysis import (
    collect_filtered_tokens,
    count_tokens,
    explode_tokens,
    explode_unicode_tokens,
    build_vocabulary,
    remove_stop_words,
)
from docloom.operators.indexing import extract_catalog_texts, extract_film_texts
from docloom.operators.sizing import repartition_small_input
from docloom.scratch import scratch_folder
from docloom.sinks.releases import publish
from docloom.sources.catalog import read_catalog
from docloom.sources.tables import read_table

__all__ = [
    "analyzed_vocabulary",
    "english_stems",
    "russian_stems",
    "stop_word_removal",
    "text_tokens",
    "unicode_word_tokens",
]


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split titles and descriptions into lowercase tokens with their positions."""
    return explode_tokens(
        repartition_small_input(extract_film_texts(read_catalog(spark, data_dir)))
    )


def unicode_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize titles, descriptions and person names, matching the search server's standard tokenizer."""
    catalog = read_catalog(spark, data_dir)
    names = catalog.person.select(
        "id", lit("full_name").alias("field"), col("full_name").alias("text")
    )
    return explode_unicode_tokens(
        repartition_small_input(extract_film_texts(catalog).unionByName(names))
    )


def stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from titles and descriptions, preserving position gaps for phrase search."""
    return collect_filtered_tokens(
        extract_film_texts(read_catalog(spark, data_dir)),
        read_table(spark, data_dir, "stop_words"),
    )


def _stemmable_tokens(spark: SparkSession, data_dir: str, lang: str) -> DataFrame:
    token_counts = count_tokens(extract_film_texts(read_catalog(spark, data_dir)))
    return remove_stop_words(
        token_counts, read_table(spark, data_dir, "stop_words"), lang
    )


def english_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English stem of each distinct token in titles and descriptions, excluding stop words."""
    tokens = _stemmable_tokens(spark, data_dir, "en")
    return tokens.select(
        "token", english_stem(col("token")).alias("stem"), "n_occurrences"
    )


def russian_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Russian stem of each distinct Cyrillic token in titles and descriptions, excluding stop words."""
    tokens = _stemmable_tokens(spark, data_dir, "ru").filter(
        col("token").rlike(CYRILLIC_LETTER)
    )
    return tokens.select(
        "token", russian_stem(col("token")).alias("stem"), "n_occurrences"
    )


def analyzed_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each distinct token in titles, descriptions and names with its index term or exclusion reason."""
    texts = extract_catalog_texts(read_catalog(spark, data_dir))
    vocabulary = build_vocabulary(texts, read_table(spark, data_dir, "stop_words"))
    return publish(vocabulary, out_dir or scratch_folder(spark, "vocabulary"))
