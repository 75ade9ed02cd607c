"""Detect and mask plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run twice: on the original text, and on the text normalized by the transducers in ``disguises``. Matches
in the normalized text are mapped back to source offsets. Each text is processed independently, in linear time.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from docloom.llm.batches import with_text_columns
from docloom.llm.disguises import (
    AMBIGUOUS_NAMES,
    DIGITS,
    DOT_NAMES,
    TRANSDUCERS,
    RewrittenText,
)
from docloom.operators.sizing import repartition_small_input

Detector = Callable[[str], Iterator[tuple[int, int]]]

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Texts that do not match the prefilter cannot trigger any transducer or detector, so they skip per-row processing.
_UNAMBIGUOUS_NAMES = "|".join(
    name for name in [*DIGITS, "plus"] if name not in AMBIGUOUS_NAMES
)
PREFILTER_PATTERN = rf"[0-9@(\[{{<]|[^\x00-\x7fÀ-ÿ]| AT |(?i: (?:{DOT_NAMES}) |\b(?:{_UNAMBIGUOUS_NAMES})\b)"

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
            "value": pa.string(),
        }
    )
)


class Span(NamedTuple):
    """A PII match at ``text[start:end]``, with offsets in code points. ``value`` is the deobfuscated identifier."""

    kind: str
    start: int
    end: int
    disguised: bool
    value: str


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan back for the local part, since a left-to-right search is quadratic on long words."""
    min_start = 0
    for domain in MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _make_regex_detector(pattern: str, is_valid: Callable[[str], bool]) -> Detector:
    regex = re.compile(pattern)
    return lambda text: (
        match.span() for match in regex.finditer(text) if is_valid(match[0])
    )


# Each detector yields leftmost non-overlapping matches. A match that fails validation is dropped and not rescanned.
DETECTORS: dict[str, Detector] = {
    "email": _find_emails,
    "ip": _make_regex_detector(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": _make_regex_detector(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": _make_regex_detector(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
KINDS = tuple(DETECTORS)


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start, kind and end.

    All matches in the original text are kept. An obfuscated match is added unless a plain match of the same kind
    fully contains it.
    """
    rewrites, normalized = [], text
    for transducer in TRANSDUCERS:
        rewrites.append(RewrittenText(normalized, transducer))
        normalized = rewrites[-1].text
    spans = []
    for kind, detect in DETECTORS.items():
        plain_matches = list(detect(text))
        spans += [
            Span(kind, start, end, False, text[start:end])
            for start, end in plain_matches
        ]
        for start, end in detect(normalized) if normalized != text else ():
            value = normalized[start:end]
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_span(start, end)
            n_preceding = bisect_right(plain_matches, (start, len(text)))
            if not n_preceding or plain_matches[n_preceding - 1][1] < end:
                spans.append(Span(kind, start, end, True, value))
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _find_spans_in_batch(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_spans(texts[i].as_py()) if is_candidate else []
        for i, is_candidate in enumerate(candidate_mask)
    ]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace a ``spans`` column listing every ``Span`` in each document's full text.

    Null and empty texts get an empty list. Rows are processed independently, so duplicates get the same spans, and
    empty input gives empty output.
    """

    def detect_batch(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [pa.array(_find_spans_in_batch(texts), SPANS_TYPE)], ["spans"]
        )

    return with_text_columns(
        repartition_small_input(docs),
        detect_batch,
        f"spans {from_arrow_type(SPANS_TYPE).simpleString()}",
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``masked_text`` column with each PII span replaced by "[EMAIL]", "[IP]", "[CARD]" or "[PHONE]".

    Overlapping spans share the first span's placeholder. All other text is preserved; null text becomes empty.
    """

    def mask_batch(texts: pa.Array) -> pa.StructArray:
        masked = pa.array(
            map(_mask_spans, texts.to_pylist(), _find_spans_in_batch(texts)),
            pa.string(),
        )
        return pa.StructArray.from_arrays([masked], ["masked_text"])

    return with_text_columns(
        repartition_small_input(docs), mask_batch, "masked_text string"
    )
