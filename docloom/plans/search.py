"""Run saved searches and facet aggregations directly against the catalog.

Each query builds only the part of the index that its searches need, except ``stored_index_search``, which
reads from a stored index.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from docloom.jobs.search_index import SearchIndex
from docloom.jobs.searcher import Searcher
from docloom.model import NESTED_FIELDS
from docloom.operators import facets, indexing, scanning, search
from docloom.operators.analysis import Analyzer
from docloom.operators.films import PEOPLE, build_documents, films_with_genres
from docloom.operators.sizing import with_reliable_size
from docloom.scratch import scratch_folder
from docloom.session import run_concurrently
from docloom.sources.catalog import Catalog, read_catalog
from docloom.sources.tables import read_table

__all__ = [
    "browse_by_rating",
    "fuzzy_search",
    "keyword_lookup",
    "match_search",
    "more_like_this",
    "multi_field_search",
    "nested_search",
    "phrase_search",
    "ranked_search",
    "rating_facets",
    "search_genre_facets",
    "stored_index_search",
    "top_people_by_genre",
]


def saved_searches(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches").filter(col("kind") == kind)


def _prepare_searches(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    extract_terms: Callable[[DataFrame, DataFrame], DataFrame] = search.word_terms,
) -> tuple[Catalog, Analyzer, DataFrame]:
    """Return the catalog, its text analyzer, and the query terms of the saved searches of the given kind."""
    catalog = read_catalog(spark, data_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    analyzer, terms = run_concurrently(
        spark,
        lambda: Analyzer.of(indexing.extract_catalog_texts(catalog), stop_words),
        lambda: extract_terms(saved_searches(spark, data_dir, kind), stop_words),
    )
    return catalog, analyzer, terms


def match_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match search, return the films whose searched field contains all query terms."""
    catalog, analyzer, terms = _prepare_searches(spark, data_dir, "match")
    return search.match_all_terms(
        scanning.scan_term_frequencies(catalog, analyzer, terms), terms
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match phrase searches by relative term position and return each hit's match count and first position."""
    catalog, analyzer, terms = _prepare_searches(
        spark, data_dir, "phrase", search.phrase_terms
    )
    return search.match_phrase(
        scanning.scan_phrase_occurrences(catalog, analyzer, terms), terms
    )


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fuzzy search, return the films that match every query term within the allowed edit distance."""
    catalog, analyzer, terms = _prepare_searches(spark, data_dir, "fuzzy")
    expansions = search.close_terms(terms, analyzer.known_terms())
    return search.match_fuzzy(
        scanning.scan_term_frequencies(catalog, analyzer, expansions), expansions
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films for each match search, ranked by BM25 score on the searched field."""
    catalog, analyzer, terms = _prepare_searches(spark, data_dir, "match")
    occurrences = indexing.extract_term_occurrences(build_documents(catalog), analyzer)
    scores = search.bm25_scores(search.matches_in(occurrences, terms), terms)
    return search.get_top_hits(scores).select("search_id", "place", "id", "score")


def multi_field_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films per match search, ranked by best field score across titles, descriptions and names."""
    catalog, analyzer, terms = _prepare_searches(spark, data_dir, "match")
    occurrences = indexing.extract_term_occurrences(
        build_documents(catalog), analyzer, search.BEST_FIELDS
    )
    terms = search.expand_terms_to_fields(terms)
    return search.rank_by_best_field(
        search.bm25_scores(search.matches_in(occurrences, terms), terms)
    )


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each seed film, return the ten other films whose descriptions best match its most distinctive terms."""
    films = read_table(spark, data_dir, "film_work")
    fields = ["description"]
    analyzer = Analyzer.of(
        indexing.extract_document_texts(films, fields),
        read_table(spark, data_dir, "stop_words"),
    )
    seed_films = films.join(
        search.get_seed_films(saved_searches(spark, data_dir, "like")), "id"
    )
    seed_postings = indexing.compute_term_frequencies(
        indexing.extract_term_occurrences(
            seed_films, analyzer, fields, ("search_id", "id")
        )
    )
    occurrences = indexing.extract_term_occurrences(films, analyzer, fields)
    return search.find_similar_films(
        partial(search.matches_in, occurrences), seed_postings
    )


def keyword_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyword search, return the films with an exact match on id, genre, title or person id."""
    searches = saved_searches(spark, data_dir, "keyword")
    return search.match_keyword(
        scanning.scan_keyword_entries(read_catalog(spark, data_dir), searches), searches
    )


def nested_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each nested search, return the films where a single actor or writer matches both the id and the name."""
    catalog = read_catalog(spark, data_dir)
    people = catalog.person.select(
        col("id").alias("person_id"), col("full_name").alias("name")
    )
    searches = saved_searches(spark, data_dir, "nested")
    stop_words = read_table(spark, data_dir, "stop_words")
    paths = (
        when(col("role") == field.role, field.name)
        for field in PEOPLE.lists
        if field.name in NESTED_FIELDS
    )
    credits = catalog.person_film_work.select(
        col("film_work_id").alias("id"), coalesce(*paths).alias("path"), "person_id"
    )
    conditions = search.build_person_conditions(searches, stop_words)
    analyzer = Analyzer.of(
        indexing.extract_person_texts(catalog), stop_words
    ).narrowed_to(conditions)
    hits = search.match_nested(
        credits, search.match_people(search.person_terms(people, analyzer), conditions)
    )
    return hits.join(catalog.film_work, "id", "left_semi").select(*hits.columns)


def browse_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page and total hit count for each saved genre and rating filter, highest rated first."""
    films = films_with_genres(read_catalog(spark, data_dir)).select(
        "id", "title", "rating", "genres"
    )
    return search.browse(
        with_reliable_size(films, "film-genres"),
        saved_searches(spark, data_dir, "browse"),
    )


def stored_index_search(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run all saved searches against the index at ``index_dir``, building an index first if none is given."""
    stop_words = read_table(spark, data_dir, "stop_words")
    if index_dir is None:
        index = SearchIndex.build(
            read_catalog(spark, data_dir), stop_words, scratch_folder(spark, "index")
        )
    else:
        index = SearchIndex.open(index_dir, stop_words)
    return Searcher(index).hits(read_table(spark, data_dir, "saved_searches"))


def search_genre_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and mean rating by genre for each match search."""
    return facets.aggregate_hits_by_genre(
        match_search(spark, data_dir), films_with_genres(read_catalog(spark, data_dir))
    )


def rating_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all films by genre and integer rating bucket."""
    return facets.aggregate_rating_bands(
        films_with_genres(read_catalog(spark, data_dir))
    )


def top_people_by_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` actors and top ``k`` writers in each genre by film count."""
    return facets.rank_people_by_credits(
        read_catalog(spark, data_dir), ("actor", "writer"), k
    )
