"""Reference implementation of strict document schema validation, using Python's JSON parser."""

import json
import math
import re
import struct

SCALARS = ["id", "title", "description"]
LISTS = ["genre", "director", "actors_names", "writers_names"]
NESTED = ["actors", "writers"]
FIELDS = ["id", "imdb_rating", "genre", "title", "description", *LISTS[1:], *NESTED]


def parse(body: str) -> dict | None:
    try:
        value = json.loads(body, parse_constant=lambda constant: int(constant))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_float32(value: float) -> float | None:
    try:
        narrowed = struct.unpack("<f", struct.pack("<f", value))[0]
    except OverflowError:
        return None
    return narrowed if math.isfinite(narrowed) else None


def _rating(value) -> float | None:
    is_number = type(value) in (int, float)
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.A
    )
    return as_float32(float(str(value))) if is_number or is_numeric_string else None


def _as_list(value) -> list:
    return value if isinstance(value, list) else [value]


def unknown_fields(document: dict) -> set[tuple[str, str]]:
    unknown = {("", key) for key in document if key not in FIELDS}
    for path in NESTED:
        for person in _as_list(document.get(path)):
            if isinstance(person, dict):
                unknown |= {(path, key) for key in person if key not in ("id", "name")}
    return unknown


def verdict(body: str | None) -> str:
    if not (body or "").strip(" \t\n\r\f\v"):
        return "blank"
    if body.startswith('{"index"'):
        return "action"
    document = parse(body)
    if document is None:
        return "malformed"
    if unknown_fields(document):
        return "unknown_field"
    if (
        document.get("imdb_rating") is not None
        and _rating(document["imdb_rating"]) is None
    ):
        return "bad_rating"
    people = [
        person
        for path in NESTED
        for person in _as_list(document.get(path))
        if person is not None
    ]
    if not all(isinstance(person, dict) for person in people):
        return "bad_type"
    scalars = [document.get(field) for field in SCALARS]
    scalars += [element for field in LISTS for element in _as_list(document.get(field))]
    scalars += [value for person in people for value in person.values()]
    return (
        "bad_type"
        if any(isinstance(value, (dict, list)) for value in scalars)
        else "accepted"
    )


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _to_stored_value(field: str, value):
    if value is None or field in SCALARS:
        return _text(value)
    if field in LISTS:
        return [_text(element) for element in _as_list(value)]
    if field in NESTED:
        return [
            None if item is None else (_text(item.get("id")), _text(item.get("name")))
            for item in _as_list(value)
        ]
    return _rating(value)


def load(lines: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Upsert valid documents in line order and return the target documents and each document line's outcome."""
    target, outcomes = {}, {}
    for line in sorted(lines, key=lambda line: (line["request_id"], line["line_no"])):
        position, status = (line["request_id"], line["line_no"]), verdict(line["body"])
        if status == "accepted":
            document = [
                _to_stored_value(field, parse(line["body"]).get(field))
                for field in FIELDS
            ]
            doc_id = document[0]
            if doc_id in target:
                outcomes[target[doc_id][-2:]] = ("superseded", doc_id)
            if doc_id is not None:
                target[doc_id] = (*document, *position)
            outcomes[position] = ("no_id" if doc_id is None else "current", doc_id)
        elif status not in ("blank", "action"):
            outcomes[position] = (status, None)
    return list(target.values()), [
        (*position, *outcome) for position, outcome in outcomes.items()
    ]
