"""A small catalogue of edge cases. All data is synthetic, including the malformed JSON."""

import json
import random
from datetime import UTC, datetime, timedelta

CUTOFF = datetime(2023, 12, 1, tzinfo=UTC)
IMPORTED_AT = datetime(2020, 2, 3, 8, 15, 42, 118204, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

WORDS = (
    "star stars starring war wars King's kings running runs relational ponies happy happiness road roads trip "
    "sci-fi 3.14 12,500 the the of and a to и не на война ВОЙНЫ мир мира красивая бежавшись ёлки İstanbul "
    "ΟΔΟΣ café cafe\u0301 o’clock snake_case 😀 stat start stare 𝔘nicode 東京"
).split()
NAMES = [
    "Ann Lee",
    "ann  LEE",
    "Lee Ann",
    "Bo Kim",
    "Ёжик Туманов",
    "N/A",
    "",
    "The",
    "Ｚed",
    "𝔘na Star",
    "--",
    None,
]
RATINGS = [
    0.0,
    -0.0,
    5.5,
    6.7,
    6.7,
    7.1,
    8.3,
    8.3,
    10.0,
    None,
    -1.0,
    74.0,
    9.9e99,
    float("nan"),
    float("-inf"),
]
ROLES = (
    ["actor"] * 5
    + ["writer"] * 3
    + ["director"] * 2
    + ["producer", "Actor", "actor ", "", None]
)
GENRE_NAMES = [
    "Drama",
    "Drama",
    "drama",
    "Comedy",
    "Comedy ",
    "Сказка",
    "",
    None,
    "Unused",
]
TEXT_FIELDS = [
    "title",
    "description",
    "director",
    "actors_names",
    "writers_names",
    "actors.name",
    "writers.name",
]

STOP_WORDS = {
    "en": "a an and are as at be but by for if in is it no not of on or the to",
    "ru": "и не на в был",
}

ACTION_LINES = [
    '{"index":{"_index":"movies"}}',
    '{"index":{"_index":"movies","_id":"f001"}}',
    '{"index" : {"_index": "other", "_id": 7}}',
    '{"index":{}}',
    '{"index":null}',
    '{"index":[{"_index":"movies"}]}',
    '{"index":{"_in',
    '{"index":{"_index":"movies"}} x',
]
EDGE_CASE_DOCUMENT_LINES = [
    None,
    "",
    " \t\r\v",
    "\u00a0",
    "{}",
    "null",
    "42",
    '"text"',
    '[{"id":"f001"}]',
    ' {"index":{"_index":"movies"}}',
    '{"id":',
    '{"id":"x1",}',
    "{'id':'x2'}",
    '{"id":"x3"}{"id":"x4"}',
    '{"id":"x5"},{"id":"x6"}',
    '{"id":"x7"}] [',
    '{"id":"x8"} trailing',
    '{"id":"x9","imdb_rating":NaN}',
    '{"id":"y0","imdb_rating":07}',
    '{"id":"y1","title":"tab\there"}',
    ' {"id":"y2"} \n',
    '{"id":"y3","budget":null}',
    '{"id":"y4","Title":"A","imdb_rating":"N/A"}',
    '{"id":"y5","\\u0433\\u043e\\u0434":1999,"":1}',
    '{"id":"y6","actors":[{"id":"p1","age":3},{"age":4}],"writers":{"Name":null}}',
    '{"id":"y7","directors":[{"age":3}]}',
    '{"id":"y8","actors":[[{"age":3}]]}',
    '{"id":"z0","imdb_rating":"8.5"}',
    '{"id":"z1","imdb_rating":"0.9e1"}',
    '{"id":"z2","imdb_rating":" 8.5"}',
    '{"id":"z2","imdb_rating":"8.5\\n"}',
    '{"id":"z3","imdb_rating":"1e39"}',
    '{"id":"z4","imdb_rating":1e400}',
    '{"id":"z5","imdb_rating":true}',
    '{"id":"z6","imdb_rating":[7.5],"title":{}}',
    '{"id":"z7","imdb_rating":""}',
    '{"id":"z8","imdb_rating":"NaN"}',
    '{"id":"z9","imdb_rating":3.4028235e38}',
    '{"id":"w0","genre":"Drama","director":7,"actors":{"name":true},"writers":[]}',
    '{"id":"w1","genre":[null,18,"a","a"],"actors":[null,{},{"id":5,"name":null}]}',
    '{"id":"w2","genre":[["Drama"]]}',
    '{"id":"w3","genre":{"name":"Drama"}}',
    '{"id":"w4","title":["A"]}',
    '{"id":"w5","actors":"N/A"}',
    '{"id":"w6","writers":[1]}',
    '{"id":"w7","actors":[{"id":["p1"]}]}',
    '{"id":"w8","title":"[1]","description":"{\\"a\\":1}","genre":"[\\"Drama\\"]"}',
    '{"id":"w9","title":123456789012345678901234567890123456789012345,"description":false}',
    '{"\\u0069d":12,"title":"\\ud83d\\ude00 \\\\"}',
    '{"id":null,"title":"no id"}',
    '{"id":"","genre":null,"actors":null}',
    '{"id":{}}',
]
STATES = {
    "movies": '{"last_record_date": "2023-12-01 03:00:00+03:00"}',
    "fraction": '{"owner": "x", "last_record_date": "2023-11-30 16:29:59.999999-07:30"}',
    "trailing_zeros": '{"last_record_date": "2021-01-01 00:05:07.250700+00:00"}',
    "same_as_movies": '{"last_record_date": "01.12.2023"}',
    "start": '{"last_record_date": "01.01.1700"}',
    "before_start": '{"last_record_date": "01.01.1600"}',
    "ahead": '{"last_record_date": "2031-01-01 00:00:00+00:00"}',
    "no_zone": '{"last_record_date": "2023-12-01 00:00:00"}',
    "short_fraction": '{"last_record_date": "2023-12-01 00:00:00.25+00:00"}',
    "bad_day": '{"last_record_date": "2023-02-30 10:00:00+00:00"}',
    "bad_date": '{"last_record_date": "31.04.2023"}',
    "bad_hour": '{"last_record_date": "2023-02-03 24:00:00+00:00"}',
    "number": '{"last_record_date": 1701388800}',
    "null": '{"last_record_date": null}',
    "list": '[{"last_record_date": "01.01.2020"}]',
    "trailing": '{"last_record_date": "01.01.2020"} x',
    "torn": '{"last_record_date": "2023-12-20',
    "empty": "",
    "lost": None,
}


class TableGenerator:
    """Generates random test tables from a seed."""

    def __init__(self, seed: int, n_films: int = 420):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.films = [f"f{i:03}" for i in range(n_films)] + ["Ｆ", '𝔘"\\']
        self.people = [f"p{i:03}" for i in range(n_films // 2)]
        self.genres = [f"g{i}" for i in range(len(GENRE_NAMES))]

    def text(self, max_words: int) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(
                [
                    None,
                    "",
                    " ",
                    "the of",
                    "N/A",
                    "star star star",
                    'a "b"\\c\n{"index"',
                    "road\u2028",
                ]
            )
        words = self.random.choices(WORDS, k=self.random.randint(1, max_words))
        return "".join(
            word + self.pick([" ", " ", " ", ", ", ".\n", "! "]) for word in words
        ).strip()

    def stamp(self, recent_probability: float) -> datetime | None:
        if self.random.random() < recent_probability:
            return CUTOFF + self.pick(
                [
                    -MICROSECOND,
                    timedelta(),
                    MICROSECOND,
                    timedelta(hours=self.pick(range(700))),
                ]
            )
        old_timestamp = IMPORTED_AT + timedelta(days=self.pick(range(900)))
        return self.pick(
            [IMPORTED_AT] * 6
            + [old_timestamp] * 3
            + [None, datetime(1650, 1, 1, tzinfo=UTC)]
        )

    def link_to(self, ids: list[str]) -> str | None:
        return self.pick([self.pick(ids)] * 12 + [ids[0]] * 3 + ["unknown", None])

    def catalog(self) -> dict[str, list[tuple]]:
        pick = self.pick
        link_to = self.link_to
        regular_people = self.people[:-30]
        credits = [
            (link_to(self.films[:-90]), link_to(regular_people), pick(ROLES))
            for _ in range(2 * len(self.films))
        ]
        chained_credits = [
            (self.films[-2 - n - step], self.people[-1 - n], pick(ROLES))
            for n in range(25)
            for step in (0, 1)
        ]
        genre_links = [
            (link_to(self.films), link_to(self.genres[:-1])) for _ in self.films
        ]
        return {
            "film_work": [
                (key, self.text(3), self.text(45), pick(RATINGS), self.stamp(0.5))
                for key in self.films
            ],
            "person": [
                (
                    key,
                    pick(NAMES) if key in regular_people else "Chain Link",
                    self.stamp(0.1),
                )
                for key in self.people
            ],
            "genre": [
                (key, name, self.stamp(0.3))
                for key, name in zip(self.genres, GENRE_NAMES)
            ],
            "genre_film_work": genre_links + genre_links[:40],
            "person_film_work": credits + chained_credits + credits[:60],
        }

    def edits(self, link_tables: dict[str, list[tuple]]) -> list[tuple]:
        """Generate edits that populate every column, including those the edited table does not have."""
        ids_by_entity = {
            "film_work": self.films,
            "person": self.people,
            "genre": self.genres,
            "studio": self.films,
        }
        second = timedelta(seconds=1)
        commit_gaps = [timedelta(), second, 3 * second, 3 * second + MICROSECOND]
        edits = []
        committed_at = datetime(2023, 12, 31, 23, 59, 57, tzinfo=UTC)
        for i in range(260):
            committed_at += self.pick(commit_gaps)
            if i % 20 == 19:
                committed_at = (committed_at + timedelta(days=2)).replace(
                    minute=59, second=50, microsecond=0
                )
            entity = self.pick(
                ["film_work"] * 6
                + ["person"] * 8
                + [*link_tables] * 3
                + ["genre", "studio"]
            )
            if entity in link_tables:
                film_id, linked_id, role, *_ = (
                    *self.pick(link_tables[entity]),
                    self.pick(ROLES),
                )
                row_key = (film_id or "new", linked_id, role)
            else:
                row_key = (
                    self.pick(
                        [self.pick(ids_by_entity[entity])] * 3
                        + [ids_by_entity[entity][1]] * 3
                        + ["new"]
                    ),
                    "x",
                    "actor",
                )
            lag = self.pick(
                [timedelta(), -second, 3 * second, 4 * second, timedelta(days=90), None]
            )
            values = (
                self.pick(NAMES),
                self.text(8),
                self.pick(RATINGS),
                None if lag is None else committed_at - lag,
            )
            op = self.pick(["insert", "update", "update", "delete", "DELETE"])
            edits.append((i * 1000 - 5000, committed_at, entity, op, *row_key, *values))
        return self.shuffled(edits + self.random.sample(edits, 50) + [edits[7]] * 30)

    def stored_list(self, make_element) -> list | None:
        return self.pick(
            [None, *([make_element() for _ in range(size)] for size in (0, 1, 2, 3, 4))]
        )

    def stored_document(self) -> list:
        def make_name() -> str | None:
            return self.pick(NAMES)

        def make_person() -> dict | None:
            return self.pick(
                [{"id": self.link_to(self.people[:12]), "name": make_name()}] * 7
                + [None]
            )

        genres = self.stored_list(lambda: self.pick(GENRE_NAMES))
        credit_lists = [
            self.stored_list(make_element)
            for make_element in (
                make_name,
                make_name,
                make_name,
                make_person,
                make_person,
            )
        ]
        return [self.pick(RATINGS), genres, self.text(3), self.text(20), *credit_lists]

    def load_log(self) -> list[tuple]:
        entries, latest_by_film = [], {}
        for i in range(300):
            film_id = self.pick(
                [
                    self.films[0],
                    self.pick(self.films[:60]),
                    self.pick([*self.films[:60], "gone"]),
                ]
            )
            new_values = self.stored_document()
            document = [
                (
                    new
                    if self.random.random() < 0.08
                    else self.shuffled(old) if isinstance(old, list) else old
                )
                for old, new in zip(latest_by_film.get(film_id, new_values), new_values)
            ]
            latest_by_film[film_id] = document
            loaded_at = datetime(2023, 8, 17, tzinfo=UTC) + timedelta(
                days=i // 10 + self.pick([0, 0, 0, -9])
            )
            entries.append((i * 7 - 20, i // 10, loaded_at, film_id, *document))
        return self.shuffled(entries)

    def bulk_lines(self) -> list[tuple]:
        def make_document_line() -> str:
            return json.dumps(
                {
                    "id": self.pick(self.films[:20]),
                    "title": self.text(3),
                    "imdb_rating": 7.3,
                }
            )

        def make_bulk_item() -> list[str]:
            return self.pick(
                [[self.pick(ACTION_LINES), make_document_line()]] * 4
                + [[make_document_line()], [ACTION_LINES[0], ""]]
            )

        requests = [
            [line for _ in range(self.pick(range(1, 5))) for line in make_bulk_item()]
            for _ in range(25)
        ]
        long_request = [
            line
            for body in EDGE_CASE_DOCUMENT_LINES
            for line in (self.pick(ACTION_LINES), body)
        ]
        requests += [
            long_request,
            requests[3],
            long_request[::-1],
            long_request,
            requests[3],
            [None],
            [""],
            [None],
        ]
        lines = []
        for request_index, bodies in enumerate(requests):
            step = self.pick([1, 1, 5])
            lines += [
                (request_index * 10, 1 + line_index * step, body)
                for line_index, body in enumerate(bodies)
            ]
        return self.shuffled(lines)

    def searches(self, titles: list[str | None]) -> list[tuple]:
        pick = self.pick
        searches = []
        for kind in ("match", "phrase", "fuzzy"):
            searches += [
                (kind, pick(TEXT_FIELDS[:2]), self.text(2), None, None, None)
                for _ in range(25)
            ]
            searches += [
                (kind, field, pick(NAMES), None, None, None)
                for field in TEXT_FIELDS[2:] * 3
            ]
            searches += [
                (kind, field, "star", None, None, None)
                for field in ("title.raw", "Title", None)
            ]
            edge_case_texts = [
                "star star",
                "the war of the star and",
                "sta",
                "xtar wr",
                "hapy rod",
                "istanbl",
                "stanbulx 東京",
            ]
            searches += [
                (kind, "description", text, None, None, None)
                for text in edge_case_texts
            ]
        keyword_values = {
            "id": self.films,
            "genre": GENRE_NAMES,
            "title.raw": titles,
            "title": titles,
            None: titles,
        }
        keyword_values |= {
            "actors.id": self.people[:3],
            "writers.id": [*self.people[:3], "unknown"],
        }
        searches += [
            ("keyword", field, pick(keyword_values[field]), None, None, None)
            for field in [*keyword_values] * 5
        ]
        for _ in range(60):
            person_id = pick([None, None, self.people[0], pick(self.people), "unknown"])
            path = pick(["actors", "actors", "writers", "director"])
            searches.append(("nested", path, pick(NAMES), person_id, None, None))
        bounds = [None, None, 6.7, 8.3, 0.0, 10.0, 1e300, float("nan")]
        searches += [
            ("browse", "genre", pick(GENRE_NAMES), None, pick(bounds), pick(bounds))
            for _ in range(60)
        ]
        searches += [
            ("like", pick([None, "title"]), self.link_to(self.films), None, None, None)
            for _ in range(15)
        ]
        return [(search_id, *search) for search_id, search in enumerate(searches)]

    def shuffled(self, rows: list) -> list:
        return self.random.sample(rows, len(rows))

    def orders(self) -> dict[str, list[tuple]]:
        def pick_foreign_key(n_valid_keys: int) -> int | None:
            return self.pick([*range(n_valid_keys + 1), None])

        return {
            "orders": [(key, self.pick([1.5, 20.25, None])) for key in range(40)],
            "part": [
                (key, self.pick(["TIN", "tin", "BRASS", None])) for key in range(8)
            ],
            "supplier": [(key, self.pick(NAMES)) for key in range(12)],
            "lineitem": [
                (
                    self.pick(range(5, 45)),
                    pick_foreign_key(8),
                    pick_foreign_key(12),
                    self.pick([*"AARNa", None]),
                )
                for _ in range(200)
            ],
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, with values in schema column order."""
    generator = TableGenerator(seed)
    catalog = generator.catalog()
    long_text = (
        " ".join(generator.random.choices(WORDS, k=6000)) + " " + "a.b" * 3000 + "ing"
    )
    return {
        **catalog,
        **generator.orders(),
        "catalog_edits": generator.edits(
            {name: catalog[name] for name in ("genre_film_work", "person_film_work")}
        ),
        "loaded_movies": generator.load_log(),
        "bulk_lines": generator.bulk_lines(),
        "sync_state": list(STATES.items()),
        "stop_words": [
            (word, lang) for lang, words in STOP_WORDS.items() for word in words.split()
        ]
        + [("trip", "de")],
        "saved_searches": generator.searches(
            [film[1] for film in catalog["film_work"][:30]]
        ),
        "documents": list(
            enumerate([long_text, long_text, *(generator.text(80) for _ in range(30))])
        ),
    }
