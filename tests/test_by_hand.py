"""Check queries against hand-computed results on synthetic rows, independently of the SQL definitions."""

import pytest

from docloom.cursor import Cursor
from docloom.functions.times import HOUR
from docloom.plans import documents, load_log, source
from tests.six_films import SIX_FILMS
from tests.support import Dataset, assert_rows, day

STAR_ROAD = ("f1", "Star Road", 8.6)


def edit(edit_id: int, entity: str, op: str, updated_day: int | None) -> tuple:
    return (
        edit_id,
        day(20),
        entity,
        op,
        "x",
        *[None] * 5,
        updated_day and day(updated_day),
    )


def entry(
    entry_id: int, batch_id: int, film_id: str, title: str, genre: list[str] | None
) -> tuple:
    return (
        entry_id,
        batch_id,
        day(batch_id),
        film_id,
        float("nan"),
        genre,
        title,
        *[None] * 6,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return Dataset.write(
        tmp_path_factory.mktemp("by-hand"),
        **SIX_FILMS,
        orders=[(1, 10.0), (2, 20.0)],
        lineitem=[
            (1, 1, 2, "A"),
            (1, 1, 2, "A"),
            (1, 2, 1, "A"),
            (1, 9, 9, "R"),
            (1, 1, 3, "a"),
            (7, 1, 1, "N"),
        ],
        part=[(1, "tin"), (2, "Zinc")],
        supplier=[(1, "Acme"), (2, "Acme"), (3, "Bolt")],
        catalog_edits=[
            edit(6, "genre", "update", 5),
            edit(1, "film_work", "update", 5),
            edit(2, "person_film_work", "delete", None),
            edit(3, "person", "delete", None),
            edit(4, "person", "insert", None),
            *[edit(5, "person", "update", 3)] * 2,
            edit(7, "genre", "update", 6),
        ],
        loaded_movies=[
            entry(5, 3, "f1", "Old", ["a", "b"]),
            entry(1, 1, "f1", "Old", ["a", "b"]),
            entry(2, 1, "f1", "Old", ["b", "a"]),
            entry(3, 2, "f1", "New", ["a"]),
            entry(4, 2, "f2", "Other", None),
            entry(6, 3, "f2", "Other", []),
        ],
    ).dir


EXPECTED = {
    documents.person_documents: [
        ("p1", "Ann Lee", ["actor"], 1, [STAR_ROAD], day(1)),
        ("p2", "Ann Lee", ["actor"], 1, [STAR_ROAD], day(1)),
        ("p3", "Bo Kim", ["director", "writer"], 1, [STAR_ROAD], day(2)),
        ("p4", "Cy", ["producer"], 1, [("f6", "Backstage", 6.1)], day(5)),
    ],
    documents.genre_documents: [
        ("g1", "Drama", 2, [STAR_ROAD, ("f4", "Ghost", 5.5)], day(4)),
        ("g2", "Action", 2, [STAR_ROAD, ("f3", "Звёздные войны", 7.0)], day(3)),
    ],
    documents.order_documents: [
        (
            1,
            10.0,
            ["Zinc", "tin", None],
            ["Acme"],
            [None],
            None,
            [(1, "Acme"), (2, "Acme")],
            [(None, None)],
        ),
        (2, 20.0, [None], None, None, None, None, None),
    ],
    source.missed_edits: [
        (2, "person_film_work", "x", "link", day(5), None),
        (3, "person", "x", "delete", day(5), None),
        (4, "person", "x", "undated", day(5), None),
        (5, "person", "x", "late", day(5), 48 * HOUR),
        (6, "genre", "x", "late", day(5), 0),
    ],
    load_log.document_history: [
        ("f1", 1, 1, 2, day(1), day(2), []),
        ("f1", 2, 3, 1, day(2), day(3), ["genre", "title"]),
        ("f1", 3, 5, 1, day(3), None, ["genre", "title"]),
        ("f2", 1, 4, 1, day(2), day(3), []),
        ("f2", 2, 6, 1, day(3), None, ["genre"]),
    ],
    load_log.load_batch_audit: [
        (1, day(1), 2, 1, 0, 1, 0),
        (2, day(2), 2, 1, 1, 0, 0),
        (3, day(3), 2, 0, 2, 0, 2),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])


def test_change_fanout(spark, folder):
    """The changes to Bo Kim and the Action genre both affect the first film, so neither counts as its sole cause."""
    expected = [
        ("person", "p3", day(2), 1, 0),
        ("person", "p4", day(5), 1, 1),
        ("genre", "g2", day(3), 2, 1),
    ]
    assert_rows(documents.change_fanout(spark, folder, Cursor(day(1))), expected)
