from dataclasses import replace

import pytest

from docloom.operators import joins, nesting
from docloom.operators.films import FILMS, PEOPLE, build_documents
from docloom.operators.nesting import ListField, build_nested_documents
from docloom.sources.catalog import read_catalog
from tests.support import assert_rows, day


def test_documents_match_hand_computed_results(six_films):
    list_columns = (
        "genre",
        "director",
        "actors_names",
        "writers_names",
        "actors",
        "writers",
    )
    namesakes = [("p1", "Ann Lee"), ("p2", "Ann Lee")]
    assert_rows(
        build_documents(six_films()).select("id", *list_columns, "last_update_at"),
        [
            (
                "f1",
                ["Action", "Drama"],
                ["Bo Kim"],
                ["Ann Lee"],
                ["Bo Kim"],
                namesakes,
                [("p3", "Bo Kim")],
                day(3),
            ),
            ("f2", [None], None, None, None, None, None, day(2)),
            ("f3", ["Action"], None, None, None, None, None, day(3)),
            ("f4", ["Drama", None], None, [None], None, [(None, None)], None, day(4)),
            ("f5", [None], None, None, None, None, None, None),
            ("f6", [None], None, None, None, None, None, day(5)),
        ],
    )


def test_list_field_deduplicates_members_across_roles(six_films):
    people_branch = replace(
        PEOPLE,
        lists=(
            ListField("people", objects=True),
            ListField("director", role="director"),
        ),
    )
    crew_spec = replace(
        FILMS,
        branches=(people_branch,),
        fields=("id", "people", "director"),
        stamp=None,
    )
    assert_rows(
        build_nested_documents(crew_spec, six_films().tables()).filter(
            "id IN ('f1', 'f2', 'f6')"
        ),
        [
            (
                "f1",
                [("p1", "Ann Lee"), ("p2", "Ann Lee"), ("p3", "Bo Kim")],
                ["Bo Kim"],
            ),
            ("f2", [(None, None)], None),
            ("f6", [("p4", "Cy")], None),
        ],
    )


@pytest.mark.parametrize(
    ("share", "n_pushed"),
    [(0, 0), (float("inf"), 0), (0, 2000)],
    ids=["all links", "their links", "listed keys"],
)
def test_builds_complete_documents_for_selected_keys(
    spark, data, monkeypatch, share, n_pushed
):
    monkeypatch.setattr(joins, "PUSHED_KEYS", n_pushed)
    monkeypatch.setattr(nesting, "SELECTIVE_SHARE", share)
    expected = data.rows("film_documents")[::7]
    keys = spark.createDataFrame(
        [("no such film",), *((film["id"],) for film in expected)], "id string"
    )
    assert_rows(build_documents(read_catalog(spark, data.dir), keys), expected)
