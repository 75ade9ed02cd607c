from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pytest import approx

from docloom.plans import estimates
from tests.naive.index import TEXT_FIELDS, index_of
from tests.support import collect_rows


def test_approx_field_cardinality(spark, data):
    exact = {
        ("keyword", field): Counter()
        for field in ("id", "genre", "title.raw", "actors.id", "writers.id")
    }
    for row in data.rows("keyword_index"):
        exact["keyword", row["field"]][row["value"]] += 1
    for field in TEXT_FIELDS:
        exact["text", field] = Counter(
            {term: sum(tfs) for term, tfs in index_of(data).frequencies(field).items()}
        )
    actual = {
        (row[0], row[1]): row[2:]
        for row in estimates.approx_field_cardinality(spark, data.dir).collect()
    }
    assert actual == {
        key: (counts.total(), approx(len(counts), rel=0.05, abs=2))
        for key, counts in exact.items()
    }


def test_approx_people_per_genre(spark, data):
    genres = defaultdict(list)
    exact = defaultdict(set)
    for row in data.rows("film_genres"):
        genres[row["id"]].append(row["genre"])
    person_ids = {person["id"] for person in data.rows("person")}
    for film, person, role in (
        credit.values() for credit in data.rows("person_film_work")
    ):
        for genre in (
            genres[film]
            if person in person_ids and role in ("actor", "writer", "director")
            else []
        ):
            exact[genre, role].add(person)
            exact[genre, "any"].add(person)
    actual = {
        (genre, role): n
        for genre, role, n in estimates.approx_people_per_genre(
            spark, data.dir
        ).collect()
    }
    assert actual == {
        key: approx(len(people), rel=0.05, abs=2) for key, people in exact.items()
    }


def test_approx_commit_lag(spark, data):
    exact = data.sql(
        "SELECT entity, list_sort(list(epoch_us(committed_at) - epoch_us(updated_at))) AS lags "
        "FROM (SELECT DISTINCT * FROM catalog_edits WHERE updated_at IS NOT NULL) GROUP BY entity"
    )
    lags = {row["entity"]: row["lags"] for row in exact.to_pylist()}
    actual = sorted(estimates.approx_commit_lag(spark, data.dir).collect())
    assert [row[:2] for row in actual] == [
        (entity, pct) for entity in sorted(lags) for pct in (50, 90, 95, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row.entity, row.lag_micros))
    for entity, percentile, n_edits, lag in actual:
        assert n_edits == len(lags[entity]) and lag in lags[entity]
        assert bisect_right(lags[entity], lag) + 1 >= (percentile - 0.5) / 100 * n_edits
        assert bisect_left(lags[entity], lag) - 1 <= (percentile + 0.5) / 100 * n_edits


def test_approx_hot_people(spark, data):
    exact = Counter(
        row["person_id"]
        for row in data.rows("person_film_work")
        if row["person_id"] is not None
    )
    total = exact.total()
    actual = {
        row["person_id"]: row
        for row in collect_rows(estimates.approx_hot_people(spark, data.dir))
    }
    assert {
        person for person, n in exact.items() if n >= 0.001 * total
    } <= actual.keys()
    for person, row in actual.items():
        assert exact[person] >= 0.0005 * total
        assert (row["approx_links"], row["total_links"]) == (
            approx(exact[person], abs=0.0005 * total),
            total,
        )
