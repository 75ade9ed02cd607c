"""Reference text index built from nested dictionaries, with brute-force search over all films."""

import math
from collections import defaultdict
from functools import cache

from tests.naive.text import Chain
from tests.support import Dataset

TEXT_FIELDS = [
    "title",
    "description",
    "director",
    "actors_names",
    "writers_names",
    "actors.name",
    "writers.name",
]


def get_field_texts(document: dict, field: str) -> list[str | None]:
    if field in ("title", "description"):
        return [document[field]]
    if field.endswith(".name"):
        return [
            person and person["name"]
            for person in document[field.removesuffix(".name")] or []
        ]
    return document[field] or []


def get_term_positions(
    document: dict, field: str, chain: Chain
) -> dict[str, list[tuple[int, int]]]:
    """Map each term in a document field to its (element index, token position) pairs."""
    positions = defaultdict(list)
    for element_index, text in enumerate(get_field_texts(document, field)):
        for pos, term in chain.terms(text):
            positions[term].append((element_index, pos))
    return dict(positions)


class Index:
    def __init__(self, documents: list[dict], chain: Chain):
        self.chain = chain
        self.fields = {
            field: {
                film["id"]: terms
                for film in documents
                if (terms := get_term_positions(film, field, chain))
            }
            for field in TEXT_FIELDS
        }

    def films(self, field: str | None) -> dict[str, dict[str, list]]:
        return self.fields.get(field, {})

    def postings(self) -> list[tuple]:
        return [
            (field, term, film_id, len(positions), positions)
            for field, films in self.fields.items()
            for film_id, terms in films.items()
            for term, positions in terms.items()
        ]

    @cache
    def frequencies(self, field: str) -> dict[str, list[int]]:
        frequencies = defaultdict(list)
        for terms in self.films(field).values():
            for term, positions in terms.items():
                frequencies[term].append(len(positions))
        return dict(frequencies)

    def idf(self, field: str, term: str) -> float:
        doc_freq = len(self.frequencies(field)[term])
        return math.log(
            1 + (len(self.films(field)) - doc_freq + 0.5) / (doc_freq + 0.5)
        )

    def length(self, field: str, film_id: str) -> int:
        return sum(map(len, self.fields[field][film_id].values()))

    @cache
    def mean_length(self, field: str) -> float:
        return sum(self.length(field, film_id) for film_id in self.fields[field]) / len(
            self.fields[field]
        )

    def query_terms(self, search: dict) -> set[str]:
        return {term for _, term in self.chain.terms(search["query_text"])}

    def matches(self, search: dict) -> dict[str, int]:
        query_terms = self.query_terms(search)
        return {
            film_id: sum(len(terms[term]) for term in query_terms)
            for film_id, terms in self.films(search["field"]).items()
            if query_terms and query_terms <= terms.keys()
        }

    def scores(self, field: str | None, query_terms: set[str]) -> dict[str, float]:
        scores = defaultdict(float)
        for film_id, terms in self.films(field).items():
            for term in query_terms & terms.keys():
                tf = len(terms[term])
                relative_length = self.length(field, film_id) / self.mean_length(field)
                scores[film_id] += (
                    self.idf(field, term)
                    * 2.2
                    * tf
                    / (tf + 1.2 * (0.25 + 0.75 * relative_length))
                )
        return dict(scores)


def ranked(scores: dict[str, float], k: int = 10) -> list[tuple[int, str]]:
    return list(
        enumerate(sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:k], 1)
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@cache
def index_of(data: Dataset, documents: str = "film_documents") -> Index:
    return Index(data.rows(documents), Chain(data.rows("stop_words")))


def get_saved_searches(data: Dataset, kind: str) -> list[dict]:
    return [search for search in data.rows("saved_searches") if search["kind"] == kind]
