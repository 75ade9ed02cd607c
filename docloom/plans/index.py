"""Build the search index tables, together or individually."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from docloom.functions.times import timestamp_literal
from docloom.jobs.search_index import IncrementalTextIndex, SearchIndex
from docloom.operators import indexing
from docloom.operators.analysis import Analyzer
from docloom.operators.edits import apply_edits
from docloom.operators.films import build_documents
from docloom.operators.joins import lookup_join
from docloom.operators.sizing import repartition_to_fit_memory
from docloom.operators.versions import current_entries
from docloom.scratch import scratch_folder
from docloom.sinks.batches import BATCH_NO
from docloom.sinks.index_tables import publish_index_table
from docloom.sinks.releases import publish
from docloom.sources.catalog import read_catalog, read_checked_catalog
from docloom.sources.tables import read_table

__all__ = [
    "corpus_index",
    "field_lengths",
    "index_incremental_update",
    "inverted_index",
    "keyword_index",
    "nested_people",
    "search_index_build",
    "search_index_sync",
    "term_dictionary",
]

OLD_INDEX_END = datetime(2023, 9, 1, tzinfo=UTC)


def _load_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Analyzer]:
    catalog = read_catalog(spark, data_dir)
    analyzer = Analyzer.of(
        indexing.extract_catalog_texts(catalog),
        read_table(spark, data_dir, "stop_words"),
    )
    return build_documents(catalog), analyzer


def _load_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexing.compute_term_frequencies(
        indexing.extract_term_occurrences(*_load_corpus(spark, data_dir))
    )


def search_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the full index, and return the entry, film and value counts per field."""
    catalog = read_checked_catalog(spark, data_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    return SearchIndex.build(
        catalog, stop_words, out_dir or scratch_folder(spark, "index")
    ).summary()


def search_index_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the index, apply all edits to the source, and incrementally sync all four index tables.

    Returns every entry of the stored index, with the run that last loaded its film.
    """
    catalog = read_checked_catalog(spark, data_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    path = out_dir or scratch_folder(spark, "index")
    n_initial_batches = len(
        SearchIndex.build(catalog, stop_words, path).table.batches()
    )
    index = SearchIndex.open(path, stop_words)
    index.sync.poll(apply_edits(catalog, read_table(spark, data_dir, "catalog_edits")))
    run_no = when(col(BATCH_NO) > n_initial_batches, 2).otherwise(1).alias("run_no")
    return index.entries().select(
        "kind",
        "field",
        "id",
        "value",
        "tf",
        "positions",
        "elem",
        "name",
        "rating",
        run_no,
    )


def inverted_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write positional postings for the text fields of all films."""
    postings = indexing.build_text_postings(*_load_corpus(spark, data_dir))
    return publish_index_table(
        postings, out_dir or scratch_folder(spark, "postings"), "term"
    )


def term_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the frequencies and ranking weight of each term per text field."""
    return publish(
        indexing.build_term_dictionary(_load_term_frequencies(spark, data_dir)),
        out_dir or scratch_folder(spark, "terms"),
    )


def field_lengths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the term count per film and text field, both absolute and relative to the field's mean."""
    return publish(
        indexing.compute_field_lengths(_load_term_frequencies(spark, data_dir)),
        out_dir or scratch_folder(spark, "lengths"),
    )


def keyword_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exact-match index that maps ids, genres, raw titles and nested person ids to films."""
    keywords = indexing.build_keyword_entries(
        build_documents(read_catalog(spark, data_dir))
    )
    return publish_index_table(
        keywords, out_dir or scratch_folder(spark, "keywords"), "value"
    )


def nested_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one record for each actor and writer of the current documents in ``loaded_movies``."""
    nested_entries = indexing.build_nested_entries(
        current_entries(read_table(spark, data_dir, "loaded_movies"))
    )
    return publish(nested_entries, out_dir or scratch_folder(spark, "nested"))


def index_incremental_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = OLD_INDEX_END,
) -> DataFrame:
    """Index the documents loaded before ``since``, apply the rest incrementally, and return the changed postings."""
    load_log = read_table(spark, data_dir, "loaded_movies")
    stop_words = read_table(spark, data_dir, "stop_words")
    is_before_cutoff = col("loaded_at") < timestamp_literal(since)
    index = IncrementalTextIndex(
        spark, out_dir or scratch_folder(spark, "postings"), stop_words
    )
    index.update(load_log.filter(is_before_cutoff))
    old_postings = index.postings()
    update = index.update(load_log.filter(~is_before_cutoff))
    return indexing.diff_postings(
        lookup_join(old_postings, update.ids, "id", "left_semi"), update.postings
    )


def corpus_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write postings for the long texts in the ``documents`` table, using the same text analysis as for films."""
    texts = read_table(spark, data_dir, "documents")
    analyzer = Analyzer.of(texts, read_table(spark, data_dir, "stop_words"))
    occurrences = analyzer.terms(repartition_to_fit_memory(texts, "doc_id"))
    postings = indexing.build_postings(occurrences).select(
        "term", "doc_id", "tf", "positions"
    )
    return publish_index_table(
        postings, out_dir or scratch_folder(spark, "postings"), "term"
    )
