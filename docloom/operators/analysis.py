"""The text analysis chain: tokenization, then stop word removal and stemming, first English and then Russian.

Every token goes through every stage; there is no language detection. Functions take a DataFrame with a ``text``
column and preserve its other columns.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from docloom.functions.english import english_stem
from docloom.functions.russian import russian_stem
from docloom.functions.tokens import tokenize
from docloom.functions.unicode_words import split_long_tokens, token_type, unicode_words
from docloom.operators.sizing import (
    broadcast_if_small,
    fits_broadcast,
    with_reliable_size,
    repartition_small_input,
    repartition_by_keys,
)
from docloom.scratch import materialize

# Limits on the broadcast subset of a large vocabulary: maximum token count and maximum bytes per token.
COMMON_TOKENS = 1_000_000
COMMON_TOKEN_BYTES = 48


def explode_tokens(texts: DataFrame) -> DataFrame:
    """Return one row per token, replacing ``text`` with a zero-based ``pos`` and ``token``."""
    return texts.select(
        "*", posexplode(tokenize(col("text"))).alias("pos", "token")
    ).drop("text")


def explode_unicode_tokens(texts: DataFrame) -> DataFrame:
    """Like ``explode_tokens``, but use Unicode word segmentation, preserve case and add ``token_type``."""
    words = texts.withColumn("text", unicode_words(col("text")))
    tokens = words.select(
        "*", posexplode(split_long_tokens(col("text"))).alias("pos", "token")
    ).drop("text")
    return tokens.withColumn("token_type", token_type(col("token")))


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return ``(token, n_occurrences)`` aggregated over all texts."""
    return (
        explode_tokens(repartition_small_input(texts.select("text")))
        .groupBy("token")
        .agg(count("*").alias("n_occurrences"))
    )


def empty_stop_words(spark: SparkSession) -> DataFrame:
    """Return an empty stop word table, for analysis that keeps every token."""
    return spark.sql(
        "SELECT CAST(NULL AS STRING) AS word, CAST(NULL AS STRING) AS lang WHERE false"
    )


def flag_stop_words(
    rows: DataFrame, column: str, stop_words: DataFrame, lang: str
) -> DataFrame:
    """Add an ``is_<lang>_stop`` flag indicating whether ``column`` is a stop word in ``lang``."""
    words = stop_words.filter(col("lang") == lang).select(
        col("word").alias("_stop_word")
    )
    joined = rows.join(
        broadcast_if_small(words), col(column) == col("_stop_word"), "left"
    )
    return joined.select(
        *rows.columns, col("_stop_word").isNotNull().alias(f"is_{lang}_stop")
    )


def remove_stop_words(rows: DataFrame, stop_words: DataFrame, lang: str) -> DataFrame:
    """Drop rows whose ``token`` is a stop word in ``lang``."""
    words = stop_words.filter(col("lang") == lang).select(col("word").alias("token"))
    return rows.join(broadcast_if_small(words), "token", "left_anti")


def collect_filtered_tokens(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each text's ``tokens`` without stop words, their ``positions``, and stop word counts per language.

    The other columns of ``texts`` must form a unique key.
    """
    keys = texts.drop("text").columns
    tokens = repartition_by_keys(texts, *keys).select(
        *keys, posexplode_outer(tokenize(col("text"))).alias("pos", "token")
    )
    flagged = flag_stop_words(
        flag_stop_words(tokens, "token", stop_words, "en"), "token", stop_words, "ru"
    )
    is_en_stop = col("is_en_stop")
    is_ru_stop = col("is_ru_stop") & ~col("is_en_stop")
    retained_token = when(
        col("token").isNotNull() & ~is_en_stop & ~is_ru_stop, struct("pos", "token")
    )
    return (
        flagged.groupBy(*keys)
        .agg(
            sort_array(collect_list(retained_token)).alias("kept"),
            count_if(is_en_stop).cast("int").alias("n_english"),
            count_if(is_ru_stop).cast("int").alias("n_russian"),
        )
        .select(
            *keys,
            col("kept.token").alias("tokens"),
            col("kept.pos").alias("positions"),
            "n_english",
            "n_russian",
        )
    )


def analyse_tokens(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Analyse ``token``, adding ``term`` (null for stop words) and ``dropped_by`` (the stop word's language)."""
    stemmed = flag_stop_words(rows, "token", stop_words, "en").withColumn(
        "_stem", english_stem(col("token"))
    )
    flagged = flag_stop_words(stemmed, "_stem", stop_words, "ru")
    dropped_by = when(col("is_en_stop"), "en").when(col("is_ru_stop"), "ru")
    term = when(dropped_by.isNull(), russian_stem(col("_stem")))
    return flagged.select(
        *rows.columns, term.alias("term"), dropped_by.alias("dropped_by")
    )


def build_vocabulary(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(token, term, dropped_by, n_occurrences)`` for every distinct token in the texts."""
    return analyse_tokens(count_tokens(texts), stop_words).select(
        "token", "term", "dropped_by", "n_occurrences"
    )


def _mark_non_nullable(term: Column) -> Column:
    """Mark a term as non-nullable. Otherwise a downstream join adds a null check that re-evaluates the stemmers."""
    return coalesce(term, lit("")).alias("term")


def analyse_texts(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per term, with ``pos`` and ``term``. Every token is stemmed inline, which suits short texts."""
    analysed = analyse_tokens(explode_tokens(texts), stop_words).filter(
        col("dropped_by").isNull()
    )
    return analysed.select(
        *texts.drop("text").columns, "pos", _mark_non_nullable(col("term"))
    )


@dataclass(frozen=True)
class Analyzer:
    """Corpus analyzer that stems each distinct token once and resolves occurrences by vocabulary lookup."""

    stop_words: DataFrame
    vocabulary: DataFrame

    @classmethod
    def of(cls, corpus: DataFrame, stop_words: DataFrame) -> "Analyzer":
        return cls(
            stop_words, materialize(build_vocabulary(corpus, stop_words), "vocabulary")
        )

    def known_terms(self) -> DataFrame:
        return self.vocabulary.filter(col("term").isNotNull()).select("term").distinct()

    def narrowed_to(self, target_terms: DataFrame) -> "Analyzer":
        """Return an analyzer with its vocabulary pruned to each ``term`` in ``target_terms``. It may skip other terms."""
        vocabulary = self.vocabulary.join(
            broadcast_if_small(target_terms.select("term")), "term", "left_semi"
        )
        return replace(self, vocabulary=with_reliable_size(vocabulary, "vocabulary"))

    def terms(self, texts: DataFrame) -> DataFrame:
        """Like ``analyse_texts``, for texts from the corpus. Preserves the input partitioning.

        Tokens are never shuffled, so frequent words cause no skew. If the vocabulary is too large to
        broadcast, only common tokens are looked up and rare ones are stemmed inline.
        """
        passthrough_columns = texts.drop("text").columns
        if fits_broadcast(self.vocabulary):
            terms = self.vocabulary.filter(col("term").isNotNull()).select(
                "token", "term"
            )
            return (
                explode_tokens(texts)
                .join(broadcast(terms), "token")
                .select(*passthrough_columns, "pos", "term")
            )

        joined = explode_tokens(texts).join(
            broadcast(self._common_tokens()), "token", "left"
        )
        is_rare = col("is_common").isNull()
        candidates = joined.filter(is_rare | col("common_term").isNotNull()).select(
            *passthrough_columns,
            "pos",
            "common_term",
            when(is_rare, col("token")).alias("token"),
        )
        analysed = analyse_tokens(candidates, self.stop_words).filter(
            col("dropped_by").isNull()
        )
        return analysed.select(
            *passthrough_columns,
            "pos",
            _mark_non_nullable(coalesce("common_term", "term")),
        )

    def _common_tokens(self) -> DataFrame:
        """Return short tokens with relative frequency at least ``1 / COMMON_TOKENS``, so at most ``COMMON_TOKENS`` rows."""
        total = self.vocabulary.agg(F.sum("n_occurrences")).scalar()
        is_common = col("n_occurrences") >= total / COMMON_TOKENS
        return self.vocabulary.filter(
            is_common & (octet_length("token") <= COMMON_TOKEN_BYTES)
        ).select(
            "token", col("term").alias("common_term"), lit(True).alias("is_common")
        )
