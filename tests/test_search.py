from collections import defaultdict
from statistics import fmean

from docloom.plans import search, streams
from tests.naive.index import (
    TEXT_FIELDS,
    Index,
    edit_distance,
    index_of,
    ranked,
    get_saved_searches,
)
from tests.support import assert_rows


def test_match_search(spark, data):
    matches = index_of(data).matches
    expected = [
        (query["search_id"], *hit)
        for query in get_saved_searches(data, "match")
        for hit in matches(query).items()
    ]
    assert_rows(search.match_search(spark, data.dir), expected)


def test_phrase_search(spark, data):
    index, expected = index_of(data), []
    for query in get_saved_searches(data, "phrase"):
        phrase = index.chain.terms(query["query_text"])
        for film_id, terms in index.films(query["field"] if phrase else None).items():
            starts = [
                (elem, start)
                for elem, start in terms.get(phrase[0][1], [])
                if all(
                    (elem, start + pos - phrase[0][0]) in terms.get(term, [])
                    for pos, term in phrase
                )
            ]
            if starts:
                expected.append(
                    (query["search_id"], film_id, len(starts), *min(starts))
                )
    assert_rows(search.phrase_search(spark, data.dir), expected)


def test_fuzzy_search(spark, data):
    index, expected = index_of(data), []
    for query in get_saved_searches(data, "fuzzy"):
        expansions = []
        for word in index.query_terms(query):
            max_edits = (len(word) > 2) + (len(word) > 5)
            candidates = (
                term
                for term in index.frequencies(query["field"])
                if abs(len(term) - len(word)) <= 2
            )
            distances = {term: edit_distance(word, term) for term in candidates}
            expansions.append(
                {term: edits for term, edits in distances.items() if edits <= max_edits}
            )
        for film_id, terms in index.films(query["field"]).items():
            matches = [
                {term: expansion[term] for term in expansion.keys() & terms.keys()}
                for expansion in expansions
            ]
            if matches and all(matches):
                distance = sum(min(expansion.values()) for expansion in matches)
                expected.append(
                    (
                        query["search_id"],
                        film_id,
                        distance,
                        sorted(set().union(*matches)),
                    )
                )
    assert_rows(search.fuzzy_search(spark, data.dir), expected)


def test_ranked_search(spark, data):
    index, expected = index_of(data), []
    for query in get_saved_searches(data, "match"):
        scores = index.scores(query["field"], index.query_terms(query))
        expected += [
            (query["search_id"], rank, film_id, scores[film_id])
            for rank, film_id in ranked(scores)
        ]
    assert_rows(search.ranked_search(spark, data.dir), expected)


def test_multi_field_search(spark, data):
    index, expected = index_of(data), []
    for query in get_saved_searches(data, "match"):
        best_fields, scores = {}, {}
        for field in TEXT_FIELDS[:5]:
            for film_id, score in index.scores(field, index.query_terms(query)).items():
                if round(score, 6) > round(scores.get(film_id, -1), 6):
                    best_fields[film_id], scores[film_id] = field, score
        for rank, film_id in ranked(scores):
            expected.append(
                (
                    query["search_id"],
                    rank,
                    film_id,
                    best_fields[film_id],
                    scores[film_id],
                    len(scores),
                )
            )
    assert_rows(search.multi_field_search(spark, data.dir), expected)


def test_more_like_this(spark, data):
    index, expected = index_of(data), []
    films = index.films("description")
    for query in get_saved_searches(data, "like"):
        seed_terms = films.get(query["query_text"], {})
        weights = {
            term: len(positions) * index.idf("description", term)
            for term, positions in seed_terms.items()
        }
        top_terms = {term for _, term in ranked(weights, 25)}
        scores = index.scores("description", top_terms)
        scores.pop(query["query_text"], None)
        for rank, film_id in ranked(scores):
            expected.append(
                (
                    query["search_id"],
                    rank,
                    film_id,
                    scores[film_id],
                    len(top_terms & films[film_id].keys()),
                )
            )
    assert_rows(search.more_like_this(spark, data.dir), expected)


def test_nested_search(spark, data):
    index, expected = index_of(data), []
    for query in get_saved_searches(data, "nested"):
        path, query_terms = query["field"], index.query_terms(query)
        has_condition = (
            query["person_id"] is not None
            if query["query_text"] is None
            else bool(query_terms)
        )
        for film in (
            data.rows("film_documents")
            if has_condition and path in ("actors", "writers")
            else []
        ):
            person_ids = [
                person["id"]
                for person in film[path] or []
                if query["person_id"] in (None, person["id"])
                and query_terms
                <= {term for _, term in index.chain.terms(person["name"])}
            ]
            if person_ids:
                expected.append((query["search_id"], film["id"], sorted(person_ids)))
    assert_rows(search.nested_search(spark, data.dir), expected)


def test_search_genre_facets(spark, data):
    films = {film["id"]: film for film in data.rows("film_documents")}
    expected = []
    for query in get_saved_searches(data, "match"):
        hits = index_of(data).matches(query)
        ratings = defaultdict(list)
        for film in map(films.get, hits):
            for genre in set(film["genre"]) - {None} or [None]:
                ratings[genre].append(film["imdb_rating"])
        for genre, values in ratings.items():
            valid = [
                value for value in values if value is not None and 0 <= value <= 10
            ]
            expected.append(
                (
                    query["search_id"],
                    genre,
                    len(values),
                    fmean(valid) if valid else None,
                    len(hits),
                )
            )
    assert_rows(search.search_genre_facets(spark, data.dir), expected)


def test_stream_search_alerts(spark, data):
    entries = {entry["entry_id"]: entry for entry in data.rows("loaded_movies")}
    entry_index = Index(
        [{**entry, "id": entry_id} for entry_id, entry in entries.items()],
        index_of(data).chain,
    )
    matches = defaultdict(list)
    for query in get_saved_searches(data, "match"):
        for entry_id in entry_index.matches(query):
            matches[query["search_id"], entries[entry_id]["id"]].append(entry_id)
    expected = [
        (*key, min(ids), entries[min(ids)]["loaded_at"], len(ids))
        for key, ids in matches.items()
    ]
    assert_rows(streams.stream_search_alerts(spark, data.dir), expected)
