"""Searching a stored index returns the same results as searching the source tables."""

from datetime import UTC, datetime

import pytest

from docloom.jobs.search_index import SearchIndex
from docloom.jobs.searcher import Searcher
from docloom.operators import joins
from docloom.plans import search
from docloom.sources.catalog import read_catalog
from docloom.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import Dataset, assert_rows, day, collect_rows

QUERIES = {
    "match": search.match_search,
    "phrase": search.phrase_search,
    "fuzzy": search.fuzzy_search,
    "like": search.more_like_this,
    "keyword": search.keyword_lookup,
    "nested": search.nested_search,
    "browse": search.browse_by_rating,
}


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory) -> Dataset:
    """Return a dataset in which every film is loadable, with its index stored in the same directory.

    The index is built from an older catalog in which a third of the films have different text, ratings and people.
    A sync and a repair then bring it up to date.
    """
    tables = generate_edge_case_tables(3)
    films = [
        (*film[:4], day(1))
        for film in tables["film_work"]
        if film[3] is None or abs(film[3]) < 100
    ]
    old_films = [
        ("gone", *films[1][1:]),
        *((film[0], *films[i - (i % 3 == 0)][1:]) for i, film in enumerate(films)),
    ]
    credits = [
        *tables["person_film_work"],
        *((films[0][0], *credit[1:]) for credit in tables["person_film_work"][:50]),
    ]
    films[::3] = [(*film[:4], datetime(2200, 1, 1, tzinfo=UTC)) for film in films[::3]]
    old = Dataset.write(
        tmp_path_factory.mktemp("old"),
        **tables | {"film_work": old_films, "person_film_work": credits},
    )
    data = Dataset.write(
        tmp_path_factory.mktemp("loadable"), **tables | {"film_work": films}
    )

    stop_words = read_table(spark, data.dir, "stop_words")
    sync = SearchIndex.build(
        read_catalog(spark, old.dir), stop_words, f"{data.dir}/index"
    ).sync
    sync.poll(read_catalog(spark, data.dir))
    sync.repair(read_catalog(spark, data.dir))
    return data


@pytest.fixture(scope="module")
def stored(spark, indexed) -> Searcher:
    stop_words = read_table(spark, indexed.dir, "stop_words")
    return Searcher(SearchIndex.open(f"{indexed.dir}/index", stop_words))


@pytest.fixture(scope="module")
def all_hits(spark, indexed) -> list[dict]:
    return collect_rows(
        search.stored_index_search(spark, indexed.dir, f"{indexed.dir}/index")
    )


@pytest.mark.parametrize("kind", QUERIES)
def test_stored_index_hits_match_source_search(spark, indexed, stored, all_hits, kind):
    expected = collect_rows(QUERIES[kind](spark, indexed.dir))
    assert expected
    assert_rows(
        getattr(stored, kind)(search.saved_searches(spark, indexed.dir, kind)), expected
    )
    hits_for_kind = [hit for hit in all_hits if hit["kind"] == kind]
    assert_rows(
        hits_for_kind,
        [(hit["search_id"], kind, hit["id"], hit.get("place")) for hit in expected],
    )


def test_stored_index_ranking_matches_source_search(spark, indexed, stored):
    ranked = stored.ranked(search.saved_searches(spark, indexed.dir, "match"))
    assert_rows(
        ranked.select("search_id", "place", "id", "score"),
        collect_rows(search.ranked_search(spark, indexed.dir)),
    )


def test_returns_all_hits_when_terms_exceed_pushdown_limit(
    spark, indexed, stored, monkeypatch
):
    searches = search.saved_searches(spark, indexed.dir, "match")
    expected = collect_rows(stored.match(searches))
    monkeypatch.setattr(joins, "PUSHED_KEYS", 2)
    assert_rows(stored.match(searches), expected)
