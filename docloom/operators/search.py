"""Batch search, implemented as joins between query terms and the index tables.

The tables can come from a stored index or be derived on the fly. A frequent term matches a large share of the
films, so hits are always pre-aggregated or ranked within each task before they are shuffled by search.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnan,
    levenshtein,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from docloom.functions.ratings import to_index_rating
from docloom.model import NESTED_FIELDS
from docloom.operators.analysis import Analyzer, analyse_texts
from docloom.operators.indexing import field_profiles, field_totals, idf
from docloom.operators.joins import fan_out_join, lookup_join
from docloom.operators.ranking import top_k_per_group
from docloom.operators.sizing import (
    broadcast_if_small,
    repartition_small_input,
    repartition_by_keys,
)
from docloom.scratch import materialize

# BM25 parameters: term frequency saturation (K1) and field length normalization (B).
K1 = 1.2
B = 0.75

# Scores are rounded before comparison, so that floating-point summation order cannot affect ties.
SCORE_DECIMALS = 6

TOP_HITS = 10
BROWSE_PAGE_SIZE = 50
MAX_SEED_TERMS = 25

# Fields covered by a multi-field search, in tie-breaking order.
BEST_FIELDS = ("title", "description", "director", "actors_names", "writers_names")

_TERM_KEYS = ["field", "term"]


def _analyse_queries(searches: DataFrame, stop_words: DataFrame) -> DataFrame:
    return analyse_texts(
        searches.select("search_id", "field", col("query_text").alias("text")),
        stop_words,
    )


def _counted(terms: DataFrame) -> DataFrame:
    return materialize(
        terms.withColumn("n_terms", count("*").over(Window.partitionBy("search_id"))),
        "terms",
    )


def word_terms(searches: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(search_id, field, term, n_terms)`` for the distinct terms of each search's ``query_text``."""
    return _counted(
        _analyse_queries(searches, stop_words)
        .drop("pos")
        .repartition("search_id")
        .distinct()
    )


def phrase_terms(searches: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(search_id, field, term, offset, n_terms)``, where ``offset`` is relative to the first term."""
    offset = col("pos") - F.min("pos").over(Window.partitionBy("search_id"))
    return _counted(
        _analyse_queries(searches, stop_words).withColumn("offset", offset).drop("pos")
    )


def _aggregate_full_matches(grouped: GroupedData, *aggregates: Column) -> DataFrame:
    """Aggregate and keep only the groups that match all ``n_terms`` terms of their search."""
    is_complete = (count("*") == F.max("n_terms")).alias("is_complete")
    return (
        grouped.agg(is_complete, *aggregates).filter("is_complete").drop("is_complete")
    )


def match_all_terms(
    postings: DataFrame, terms: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return ``(search_id, keys, n_occurrences)`` for documents whose field has all of a search's ``word_terms``."""
    matches = fan_out_join(postings, terms, _TERM_KEYS)
    return _aggregate_full_matches(
        matches.groupBy("search_id", *keys), F.sum("tf").alias("n_occurrences")
    )


def match_phrase(occurrences: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(search_id, id, n_matches, first_elem, first_pos)`` for films that match the ``phrase_terms``.

    Term occurrences are grouped by the phrase start position they imply, which avoids comparing positions
    pairwise.
    """
    matches = fan_out_join(occurrences, terms, _TERM_KEYS)
    by_start = matches.groupBy(
        "search_id", "id", "elem", (col("pos") - col("offset")).alias("start")
    )
    first_match = F.min(struct("elem", "start"))
    return (
        _aggregate_full_matches(by_start)
        .groupBy("search_id", "id")
        .agg(
            count("*").alias("n_matches"),
            first_match["elem"].alias("first_elem"),
            first_match["start"].alias("first_pos"),
        )
    )


def _max_edit_distance(length: Column) -> Column:
    """Return the maximum edit distance allowed for a query term of the given length."""
    return when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


def _split_into_segments(terms: DataFrame) -> DataFrame:
    """Split a term of ``length`` into ``edits + 1`` near-equal segments, each with a ``start`` and ``width``."""

    def segment_start(segment: Column) -> Column:
        return call_function("div", col("length") * segment, col("edits") + 1).cast(
            "int"
        )

    start = segment_start(col("segment"))
    end = segment_start(col("segment") + 1)
    segments = terms.withColumn("segment", explode(sequence(lit(0), "edits")))
    return segments.withColumns({"start": start, "width": end - start})


def close_terms(terms: DataFrame, indexed_terms: DataFrame) -> DataFrame:
    """Expand ``word_terms`` to each indexed ``term`` within the maximum edit distance.

    Adds ``query_term`` and ``distance``. After k edits, at least one of the indexed term's k + 1 segments is
    unchanged and shifted by at most k positions (Li et al., "Pass-Join", 2011). Joining on these segments finds
    every matching pair without a cross join.
    """
    term_length = F.length("term")
    max_edits = col("edits")
    edit_limits = sequence(
        _max_edit_distance(term_length - 1), _max_edit_distance(term_length + 2)
    )
    segments = _split_into_segments(
        indexed_terms.select(
            "term", term_length.alias("length"), explode(edit_limits).alias("edits")
        )
    )
    segments = segments.withColumn(
        "piece", substring("term", col("start") + 1, "width")
    )

    query_terms = terms.select("term", _max_edit_distance(term_length).alias("edits"))
    query_terms = query_terms.withColumn(
        "length", explode(sequence(term_length - max_edits, term_length + max_edits))
    )
    shifted_start = explode(
        sequence(greatest(col("start") - max_edits, lit(0)), col("start") + max_edits)
    )
    join_keys = ["length", "edits", "segment", "piece"]
    probes = (
        _split_into_segments(query_terms)
        .withColumn("shifted", shifted_start)
        .withColumn("piece", substring("term", col("shifted") + 1, "width"))
        .select(col("term").alias("query_term"), *join_keys)
        .distinct()
    )
    pairs = (
        fan_out_join(segments, materialize(probes, "probes"), join_keys)
        .withColumn("distance", levenshtein("query_term", "term", 2))
        .filter(col("distance").between(0, max_edits))
        .select("query_term", "term", "distance")
        .distinct()
    )
    return materialize(
        terms.withColumnRenamed("term", "query_term").join(pairs, "query_term"),
        "close-terms",
    )


def match_fuzzy(postings: DataFrame, expansions: DataFrame) -> DataFrame:
    """Return ``(search_id, id, distance, matched_terms)`` for films matching every query term via ``close_terms``."""
    term_matches = (
        fan_out_join(postings, expansions, _TERM_KEYS)
        .groupBy("search_id", "id", "query_term", "n_terms")
        .agg(F.min("distance").alias("distance"), collect_list("term").alias("terms"))
    )
    return _aggregate_full_matches(
        term_matches.groupBy("search_id", "id"),
        F.sum("distance").cast("int").alias("distance"),
        sort_array(array_distinct(flatten(collect_list("terms")))).alias(
            "matched_terms"
        ),
    )


class Matches(NamedTuple):
    """BM25 inputs for a set of terms: ``(id, field, term, tf, n_terms)`` postings and per-field totals."""

    postings: DataFrame
    totals: DataFrame


def matches_in(rows: DataFrame, wanted: DataFrame) -> Matches:
    """Return the BM25 inputs for the ``wanted`` terms.

    ``rows`` must contain all occurrences or all postings, because every term counts towards its field's length.
    """
    profiles = field_profiles(rows, wanted)
    matched = repartition_by_keys(profiles.filter(size("found") > 0), "id")
    return Matches(
        matched.select("id", "field", "n_terms", inline("found")),
        field_totals(profiles),
    )


def _compute_term_weights(matches: Matches) -> DataFrame:
    """Return ``(field, term, idf, mean_length)`` for the matched terms."""
    weights = (
        matches.postings.groupBy(*_TERM_KEYS)
        .agg(count("*").alias("doc_freq"))
        .join(matches.totals, "field")
    )
    return materialize(
        weights.select(*_TERM_KEYS, idf().alias("idf"), "mean_length"), "term-weights"
    )


def _score_postings(
    postings: DataFrame, weights: DataFrame, terms: DataFrame
) -> DataFrame:
    """Sum BM25 term weights per search, field and film.

    Postings are partitioned by film before the join with the searches, so the fanned-out rows are never shuffled.
    """
    tf = col("tf")
    relative_length = col("n_terms") / col("mean_length")
    weight = col("idf") * (K1 + 1) * tf / (tf + K1 * (1 - B + B * relative_length))
    weighted_postings = lookup_join(postings, weights, _TERM_KEYS).select(
        *_TERM_KEYS, "id", weight.alias("weight")
    )
    return (
        fan_out_join(weighted_postings, terms, _TERM_KEYS)
        .groupBy("search_id", "field", "id")
        .agg(F.sum("weight").alias("score"), count("*").cast("int").alias("n_shared"))
    )


def bm25_scores(matches: Matches, terms: DataFrame) -> DataFrame:
    """Return ``(search_id, field, id, score, n_shared)`` for each film that matches any of a search's terms."""
    return _score_postings(matches.postings, _compute_term_weights(matches), terms)


def _round_score(score: Column | str) -> Column:
    return F.round(score, SCORE_DECIMALS)


def get_top_hits(scores: DataFrame, k: int = TOP_HITS) -> DataFrame:
    """Return the top ``k`` hits per search with their rank in ``place``, breaking ties by lowest id."""
    return top_k_per_group(
        scores, ["search_id"], [_round_score("score").desc(), "id"], k
    )


def expand_terms_to_fields(
    terms: DataFrame, fields: Sequence[str] = BEST_FIELDS
) -> DataFrame:
    """Repeat each term for every one of ``fields``, overriding the field that its search specified."""
    return terms.withColumn("field", explode(lit(list(fields))))


def rank_by_best_field(
    scores: DataFrame, fields: Sequence[str] = BEST_FIELDS, k: int = TOP_HITS
) -> DataFrame:
    """Rank films by their best-scoring field, returning ``(search_id, place, id, best_field, score, total_hits)``."""
    sort_key = struct(
        _round_score("score"), -array_position(lit(list(fields)), col("field"))
    )
    best = max_by(struct("field", "score"), sort_key)
    film_scores = scores.groupBy("search_id", "id").agg(
        best["field"].alias("best_field"), best["score"].alias("score")
    )
    hit_counts = film_scores.groupBy("search_id").agg(count("*").alias("total_hits"))
    hits = get_top_hits(film_scores, k).join(hit_counts, "search_id")
    return hits.select("search_id", "place", "id", "best_field", "score", "total_hits")


def get_seed_films(searches: DataFrame) -> DataFrame:
    """Return ``(search_id, id)`` for searches whose ``query_text`` is a film id."""
    return broadcast_if_small(
        searches.select("search_id", col("query_text").alias("id"))
    )


def find_similar_films(
    find_matches: Callable[[DataFrame], Matches],
    seed_postings: DataFrame,
    k: int = TOP_HITS,
) -> DataFrame:
    """For each search, return the other films that best match the top TF-IDF terms of its seed film.

    ``find_matches`` returns the matches for a set of terms. ``seed_postings`` is ``(search_id, field, term, id, tf)``.
    """
    seed_postings = materialize(
        seed_postings.select("search_id", *_TERM_KEYS, "id", "tf"), "model-postings"
    )
    matches = find_matches(seed_postings)
    weights = _compute_term_weights(matches)
    tfidf_order = [_round_score(col("tf") * col("idf")).desc(), "term"]
    seed_terms = top_k_per_group(
        lookup_join(seed_postings, weights, _TERM_KEYS),
        ["search_id"],
        tfidf_order,
        MAX_SEED_TERMS,
    )
    scores = _score_postings(
        matches.postings,
        weights,
        materialize(seed_terms.select("search_id", *_TERM_KEYS), "model-terms"),
    )
    candidates = lookup_join(
        scores,
        seed_postings.select("search_id", "id").distinct(),
        ["search_id", "id"],
        "left_anti",
    )
    return get_top_hits(candidates, k).select(
        "search_id", "place", "id", "score", "n_shared"
    )


def match_keyword(keywords: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``search_id`` and the film columns for each keyword entry that equals a search's ``query_text``."""
    query_values = searches.select(
        "search_id", "field", col("query_text").alias("value")
    )
    matches = fan_out_join(keywords, query_values, ["field", "value"])
    return matches.select("search_id", *keywords.drop("field", "value").columns)


def _id_term() -> Column:
    """Encode the person id as an extra name term, so that one join handles searches by name, id or both."""
    return concat(lit("id "), "person_id").alias("term")


def build_person_conditions(searches: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(search_id, field, term, n_terms)`` for the terms that must all match the same person."""
    searches = searches.filter(col("field").isin(*NESTED_FIELDS))
    name_terms = word_terms(searches, stop_words).drop("n_terms")
    valid_searches = searches.filter(col("query_text").isNull()).union(
        searches.join(name_terms, "search_id", "left_semi")
    )
    id_terms = valid_searches.filter(col("person_id").isNotNull()).select(
        "search_id", "field", _id_term()
    )
    return _counted(name_terms.unionByName(id_terms))


def person_terms(people: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return ``(person_id, name, term)`` for each name term and for the id term."""
    name_terms = analyzer.terms(
        repartition_small_input(
            people.select("person_id", "name", col("name").alias("text"))
        )
    )
    return name_terms.drop("pos").union(people.select("person_id", "name", _id_term()))


def _person_key() -> Column:
    """Build a composite key of id and name, as films stored at different times may use different names for an id."""
    return struct("person_id", "name").alias("person")


def match_people(terms: DataFrame, conditions: DataFrame) -> DataFrame:
    """Materialize ``(search_id, path, person)`` for people in ``person_terms`` who meet all of a search's conditions."""
    matches = fan_out_join(terms, conditions, ["term"]).distinct()
    return materialize(
        _aggregate_full_matches(
            matches.groupBy("search_id", col("field").alias("path"), _person_key())
        ),
        "matching-people",
    )


def match_nested(nested: DataFrame, matching_people: DataFrame) -> DataFrame:
    """Return ``(search_id, id, person_ids)`` for films that include a person found by ``match_people``.

    ``nested`` is ``(id, path, person_id)``. If it also has a ``name`` column, the name must match too.
    """
    if "name" in nested.columns:
        matches = fan_out_join(
            nested.select("*", _person_key()), matching_people, ["path", "person"]
        )
    else:
        matches = fan_out_join(
            nested,
            matching_people.select("search_id", "path", "person.person_id"),
            ["path", "person_id"],
        )
    return matches.groupBy("search_id", "id").agg(
        sort_array(collect_set("person_id")).alias("person_ids")
    )


def browse(
    films: DataFrame, searches: DataFrame, page_size: int = BROWSE_PAGE_SIZE
) -> DataFrame:
    """Return the first page and hit count for each genre and rating filter over ``(id, title, rating, genres)``.

    Films are pre-aggregated to a count and one page per genre and rating, so searches never join the full table.
    """
    # Each film is listed under each of its genres and under the null genre, which means "any genre".
    genres = array_append(coalesce("genres", array()), lit(None).cast("string"))
    films_by_genre = (
        films.select(
            "id",
            "title",
            to_index_rating(col("rating")).alias("imdb_rating"),
            explode(genres).alias("name"),
        )
        .filter(col("imdb_rating").isNotNull())
        .withColumn("shelf", struct("name"))
    )
    group_keys = ["shelf", "imdb_rating"]
    title_order = [asc_nulls_last("title"), "id"]
    group_counts = films_by_genre.groupBy(*group_keys).agg(count("*").alias("n_films"))
    group_pages = top_k_per_group(
        films_by_genre, group_keys, title_order, page_size
    ).drop("place")

    min_rating = col("low")
    max_rating = col("high")
    filters = searches.select(
        "search_id",
        struct(col("query_text").alias("name")).alias("shelf"),
        coalesce("min_rating", lit(float("-inf"))).cast("float").alias("low"),
        coalesce("max_rating", lit(float("inf"))).cast("float").alias("high"),
    ).filter(~isnan(min_rating) & ~isnan(max_rating))
    matched_groups = fan_out_join(group_counts, filters, ["shelf"]).filter(
        col("imdb_rating").between(min_rating, max_rating)
    )
    hit_counts = matched_groups.groupBy("search_id").agg(
        F.sum("n_films").alias("total_hits")
    )
    top_groups = top_k_per_group(
        matched_groups, ["search_id"], [desc("imdb_rating")], page_size
    ).drop("place")
    candidates = top_groups.join(group_pages, group_keys)
    pages = top_k_per_group(
        candidates, ["search_id"], [desc("imdb_rating"), *title_order], page_size
    )
    return pages.join(hit_counts, "search_id").select(
        "search_id", "place", "id", "title", "imdb_rating", "total_hits"
    )
