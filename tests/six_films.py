"""A synthetic film catalogue small enough to verify results by hand."""

from tests.support import day

SIX_FILMS = {
    "film_work": [
        ("f1", "Star Road", "A long trip", 8.6, day(1)),
        ("f2", "Alone", None, None, day(2)),
        ("f3", "Звёздные войны", "Война и мир", 7.0, day(1)),
        ("f4", "Ghost", None, 5.5, day(4)),
        ("f5", "Timeless", None, 1.0, None),
        ("f6", "Backstage", None, 6.1, None),
    ],
    "genre": [("g1", "Drama", day(1)), ("g2", "Action", day(3))],
    "person": [
        ("p1", "Ann Lee", day(1)),
        ("p2", "Ann Lee", day(1)),
        ("p3", "Bo Kim", day(2)),
        ("p4", "Cy", day(5)),
    ],
    "genre_film_work": [
        ("f1", "g1"),
        ("f1", "g2"),
        ("f3", "g2"),
        ("f4", "g1"),
        ("f4", "g9"),
    ],
    "person_film_work": [
        ("f1", "p1", "actor"),
        ("f1", "p1", "actor"),
        ("f1", "p2", "actor"),
        ("f1", "p3", "director"),
        ("f1", "p3", "writer"),
        ("f4", "p9", "actor"),
        ("f6", "p4", "producer"),
    ],
}

# IDs of films with a non-null change timestamp, oldest first. f1 and f3 have the same timestamp.
IN_CHANGE_ORDER = ["f2", "f1", "f3", "f4", "f6"]
