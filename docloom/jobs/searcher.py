"""Answering searches from a stored index. Searches are rows in the layout of ``saved_searches``."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, inline, lit

from docloom.jobs.search_index import PERSON, TERM, SearchIndex
from docloom.operators import indexing, search
from docloom.operators.analysis import analyse_texts
from docloom.operators.joins import lookup_join, build_pushdown_filter
from docloom.scratch import materialize
from docloom.session import run_concurrently


@dataclass(frozen=True)
class Searcher:
    """Each method runs all the searches that it is given at once, and reads only the entries of their terms.

    See ``operators.search`` for the results.
    """

    index: SearchIndex

    def _postings(self, wanted: DataFrame) -> DataFrame:
        """The postings of each ``(field, term)`` in ``wanted``, partitioned by film."""
        return indexing.filter_by_terms(
            self.index.postings(wanted.select("term")), wanted
        ).repartition("id")

    def _matches(self, wanted: DataFrame) -> search.Matches:
        return search.Matches(self._postings(wanted), self.index.field_totals())

    def _documents(self, ids: DataFrame) -> DataFrame:
        return self.index.documents().filter(
            build_pushdown_filter("id", ids.select("id"))
        )

    def match(self, searches: DataFrame) -> DataFrame:
        terms = search.word_terms(searches, self.index.stop_words)
        return search.match_all_terms(self._postings(terms).drop("n_terms"), terms)

    def phrase(self, searches: DataFrame) -> DataFrame:
        terms = search.phrase_terms(searches, self.index.stop_words)
        return search.match_phrase(
            self._postings(terms).select("field", "term", "id", inline("positions")),
            terms,
        )

    def fuzzy(self, searches: DataFrame) -> DataFrame:
        known = self.index.rows(TERM).select(col("value").alias("term"))
        expansions = search.close_terms(
            search.word_terms(searches, self.index.stop_words), known
        )
        return search.match_fuzzy(
            self._postings(expansions).drop("n_terms"), expansions
        )

    def ranked(self, searches: DataFrame, k: int = search.TOP_HITS) -> DataFrame:
        terms = search.word_terms(searches, self.index.stop_words)
        return search.get_top_hits(search.bm25_scores(self._matches(terms), terms), k)

    def like(self, searches: DataFrame, k: int = search.TOP_HITS) -> DataFrame:
        wanted = search.get_seed_films(searches)
        texts = indexing.extract_document_texts(
            self._documents(wanted).join(wanted, "id"), ["description"], wanted.columns
        )
        model_postings = indexing.compute_term_frequencies(
            analyse_texts(texts, self.index.stop_words)
        )
        return search.find_similar_films(self._matches, model_postings, k)

    def keyword(self, searches: DataFrame) -> DataFrame:
        keywords = self.index.rows("keyword", searches.select("query_text")).select(
            "field", "value", "id"
        )
        hits = materialize(search.match_keyword(keywords, searches), "hits")
        films = self._documents(hits).select("id", "title", "imdb_rating")
        return lookup_join(hits, films, "id").select("search_id", *films.columns)

    def nested(self, searches: DataFrame) -> DataFrame:
        conditions = search.build_person_conditions(searches, self.index.stop_words)
        terms = self.index.rows(PERSON, conditions.select("term")).select(
            "id", "name", "value"
        )
        people = search.match_people(
            terms.toDF("person_id", "name", "term"), conditions
        )
        entries = self.index.rows("nested", people.select("person.person_id")).select(
            "id", "field", "value", "name"
        )
        return search.match_nested(
            entries.toDF("id", "path", "person_id", "name"), people
        )

    def browse(self, searches: DataFrame) -> DataFrame:
        rating = col("imdb_rating").alias("rating")
        genres = array_compact("genre").alias("genres")
        return search.browse(
            self.index.documents().select("id", "title", rating, genres), searches
        )

    def hits(self, searches: DataFrame) -> DataFrame:
        """``(search_id, kind, id, place)`` for searches of any ``kind``. ``place`` is null for unranked kinds."""

        def answer(method) -> DataFrame:
            found = method(searches.filter(col("kind") == method.__name__))
            place = col("place") if "place" in found.columns else lit(None).cast("int")
            return found.select(
                "search_id",
                lit(method.__name__).alias("kind"),
                "id",
                place.alias("place"),
            )

        kinds = (
            self.match,
            self.phrase,
            self.fuzzy,
            self.like,
            self.keyword,
            self.nested,
            self.browse,
        )
        return reduce(
            DataFrame.union,
            run_concurrently(
                searches.sparkSession, *(partial(answer, kind) for kind in kinds)
            ),
        )
