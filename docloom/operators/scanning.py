"""Build only the index entries needed by a set of searches, directly from the source tables.

Titles and descriptions are filtered at scan time. Names are matched once per person, before any join, so only
the credits of matching people are joined to their films.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from docloom.model import NAME_FIELDS, PROSE_FIELDS
from docloom.operators import indexing
from docloom.operators.analysis import Analyzer
from docloom.operators.films import build_documents, filter_catalog_by_people
from docloom.operators.search import match_phrase
from docloom.operators.sizing import repartition_small_input
from docloom.scratch import materialize
from docloom.sources.catalog import Catalog


def _scan_occurrences(
    catalog: Catalog, documents: DataFrame, analyzer: Analyzer, query_terms: DataFrame
) -> DataFrame:
    """Find ``query_terms`` in all films' prose fields and in the name lists of ``documents``, partitioned by film."""
    prose = indexing.extract_document_texts(
        repartition_small_input(catalog.film_work), PROSE_FIELDS
    )
    texts = prose.union(indexing.extract_document_texts(documents, NAME_FIELDS))
    return indexing.filter_by_terms(analyzer.terms(texts), query_terms).repartition(
        "id"
    )


def _scan_name_occurrences(
    catalog: Catalog, analyzer: Analyzer, query_terms: DataFrame
) -> DataFrame:
    """Find ``query_terms`` in person names, treating each person as a document with their name in every name field."""
    terms = analyzer.terms(
        repartition_small_input(indexing.extract_person_texts(catalog))
    )
    occurrences = terms.select(
        "*", explode(lit(list(NAME_FIELDS))).alias("field"), lit(0).alias("elem")
    )
    return indexing.filter_by_terms(occurrences, query_terms)


def scan_term_frequencies(
    catalog: Catalog, analyzer: Analyzer, query_terms: DataFrame
) -> DataFrame:
    """Return ``(id, field, term, tf)`` for each ``(field, term)`` in ``query_terms``."""
    analyzer = analyzer.narrowed_to(query_terms)
    people = materialize(
        _scan_name_occurrences(catalog, analyzer, query_terms).select("id").distinct(),
        "named-people",
    )
    documents = build_documents(filter_catalog_by_people(catalog, people))
    return indexing.compute_term_frequencies(
        _scan_occurrences(catalog, documents, analyzer, query_terms)
    )


def scan_phrase_occurrences(
    catalog: Catalog, analyzer: Analyzer, query_terms: DataFrame
) -> DataFrame:
    """Return the occurrences that ``match_phrase`` needs to find every match of the ``phrase_terms``.

    A name's index in its list depends on the other names, so films with a matching name are built in full.
    """
    analyzer = analyzer.narrowed_to(query_terms)
    people = (
        match_phrase(
            _scan_name_occurrences(catalog, analyzer, query_terms), query_terms
        )
        .select("id")
        .distinct()
    )
    credits = filter_catalog_by_people(
        catalog, materialize(people, "named-people")
    ).person_film_work
    film_ids = materialize(credits.select("film_work_id").distinct(), "credited-films")
    return _scan_occurrences(
        catalog, build_documents(catalog, film_ids), analyzer, query_terms
    )


def scan_keyword_entries(catalog: Catalog, searches: DataFrame) -> DataFrame:
    """Return candidate keyword entries for exact matches on ``query_text``, with each film's title and rating."""
    documents = build_documents(
        filter_catalog_by_people(catalog, searches.select("query_text").distinct())
    )
    return indexing.build_keyword_entries(
        documents, keys=("id", "title", "imdb_rating")
    )
