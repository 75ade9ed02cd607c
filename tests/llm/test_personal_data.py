"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
import time

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docloom.llm import queries
from docloom.llm.personal_data import (
    PREFILTER_PATTERN,
    find_personal_data,
    mask_personal_data,
    find_spans,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    data_dir,
    documents,
    run_duckdb_query,
)
from tests.support import assert_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

FRAGMENTS = [
    *"@@..  -+()_a1é​о４\n",
    *[
        "jo@a.b",
        "1.2.",
        "256",
        "007",
        "4111 1111",
        "11111111",
        "+1 555",
        " at ",
        " AT ",
        "[at]",
        " dot ",
        "(.)",
        "com",
    ],
    *[
        "one ",
        "Five",
        "un ",
        "oh ",
        "plus ",
        "fünf",
        "nine nine nine ",
        "one.two.",
        "un.un.",
    ],
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + i % 2)) for i, digit in enumerate(digits)
            )
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *m.span())
        for kind in PATTERNS
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=16).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not spans or pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    ("disguised", "kind", "value"),
    [
        ("jo [at] example [dot] org", "email", "jo@example.org"),
        ("jo dot lee at mail dot example dot org", "email", "jo.lee@mail.example.org"),
        ("jo(AT)example.org", "email", "jo@example.org"),
        ("jo AT example DOT org", "email", "jo@example.org"),
        ("jo.34@mail7 dot example dot com", "email", "jo.34@mail7.example.com"),
        ("ana arroba ejemplo punto es", "email", "ana@ejemplo.es"),
        ("ј​о＠ехаmрlе．оrg", "email", "jo@example.org"),
        ("ﬁn [аt] example.org", "email", "fin@example.org"),
        ("192[.]0[.]2[.]17", "ip", "192.0.2.17"),
        ("one nine two dot zero dot two dot one seven", "ip", "192.0.2.17"),
        ("４１１１ １１１１ ١١١١ 𝟏𝟏𝟏𝟏", "card", "4111 1111 1111 1111"),
        (
            "four one one one 1111-1111 eins eins eins eins",
            "card",
            "4111 1111-1111 1111",
        ),
        (
            "plus one, two oh two five five five zero one four three",
            "phone",
            "+12025550143",
        ),
        ("+1 (two zero two) 555‑0143", "phone", "+1 (202) 555-0143"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(disguised, kind, value):
    prefix = "🙂 ﬃ­ two words; "
    assert find_spans(f"{prefix}{disguised}; end") == [
        (kind, len(prefix), len(prefix + disguised), True, value)
    ]
    assert pc.match_substring_regex(disguised, PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "met at noon. It rained",
        "one or two at a time",
        "un 111111111111117 x",
        "LOOK AT ME.OK",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert not find_spans(text)


def test_keeps_plain_span_nested_in_obfuscated_span():
    assert [span[1:4] for span in find_spans("jоhn@example.org")] == [
        (0, 16, True),
        (2, 16, False),
    ]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "1.", "a@", "+1 ", "one ", "a dot ", "a at ", " ", "о", "-"],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 50_000 + "@")
    assert time.process_time() - start < 5


def test_query_matches_reference_exactly_on_unobfuscated_text(spark):
    expected = []
    for doc_id, text in run_duckdb_query(
        "SELECT doc_id, text FROM documents", data_dir("sf0.01")
    ):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(queries.personal_data_spans(spark, data_dir("sf0.01")), expected)


def test_masks_full_spans_and_preserves_other_data_in_edge_case_rows(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} jоhn@example.org or +1 202 555 0143.")],
    )
    expected = [(doc_id, text or "", 0, "mine") for doc_id, text in EDGE_CASE_ROWS]
    result_df = find_personal_data(mask_personal_data(docs)).selectExpr(
        "doc_id", "masked_text", "size(spans)", "`a.b`"
    )
    assert_rows(
        result_df, [*expected, (1, f"{LONG_TEXT} [EMAIL] or [PHONE].", 3, "mine")]
    )
    assert find_personal_data(documents(spark, [])).isEmpty()
