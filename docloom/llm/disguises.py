"""Transducers that deobfuscate identifiers, with offset mapping from the output back to the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

# ``(start, end, replacement)``: a character span and the text that replaces it.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic and Greek letters and other symbols that resemble ASCII but are not mapped to it by Unicode normalisation.
HOMOGLYPH_MAP = {
    **dict(zip("аеіјорсѕухһԁӏ", "aeijopcsyxhdl", strict=True)),
    **dict(zip("АВЕІЈКМНОРСЅТУХ", "ABEIJKMHOPCSTYX", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("·•。｡", "."),
}

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}

# Words that usually mean something else. They count as digits only in a number with another spelled-out digit.
AMBIGUOUS_NAMES = ("oh", "un", "null")

# The words for "@" and "." in the same languages.
AT_NAMES = "at|ät|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"


def _build_bracketed_pattern(alternatives: str) -> str:
    return rf" {{0,2}}[(\[{{<] ?(?:{alternatives}) ?[)\]}}>] {{0,2}}"


_DIGIT_NAME = rf"(?<![^\W\d])(?:{'|'.join(DIGITS)})(?![^\W\d])"
_DIGITS = rf"(?:{_DIGIT_NAME}|[0-9]++)"
_BRACKETED_AT = _build_bracketed_pattern(f"{AT_NAMES}|@")
_BRACKETED_DOT = _build_bracketed_pattern(rf"{DOT_NAMES}|\.")
_DOT = rf"(?:{_BRACKETED_DOT}| (?:{DOT_NAMES}) )"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"

_NOT_ASCII = re.compile(r"[^\x00-\x7fÀ-ÿ]")
_SPELLED_NUMBER = re.compile(
    rf"(?:\bplus )?{_DIGITS}(?:(?:{_DOT}|[ ,.()-]{{0,2}}){_DIGITS})*+", re.I
)
_SPELLED_PART = re.compile(
    rf"plus |({_DIGIT_NAME})(?:(?:, |[ -])(?={_DIGIT_NAME}))?", re.I
)
_EMAIL_SEPARATOR = re.compile(
    rf"(?P<at>{_BRACKETED_AT}| (?:{AT_NAMES}|@) )|{_DOT}", re.I
)

# Contexts where spelled-out separators are decoded. A bare "at" is an ordinary word ("look at example.com"), so it counts
# only in uppercase or before an obfuscated dot. Quantifiers are bounded as in real addresses to keep matching linear.
_EMAIL_ADDRESS = re.compile(
    rf"(?<![a-z0-9._%+-])[a-z0-9._%+-]{{1,64}}+(?:{_DOT}[a-z0-9._%+-]{{1,64}}+){{0,4}}"
    rf"(?:@| @ |{_BRACKETED_AT}|(?-i:(?<![A-Z]) AT )| (?:{AT_NAMES}) (?=(?:{_DOMAIN_LABEL}\.){{0,8}}{_DOMAIN_LABEL}{_DOT}))"
    rf"(?:{_DOMAIN_LABEL}(?:\.|{_DOT})){{1,8}}[a-z]{{2,24}}(?![a-z0-9@])"
    rf"|(?<![0-9])[0-9]{{1,3}}(?:(?:\.|{_DOT})[0-9]{{1,3}}){{3}}(?![0-9])",
    re.I,
)


def homoglyphs(text: str) -> Iterator[Edit]:
    """Yield edits that map homoglyphs, wide or styled forms and Unicode digits to ASCII and drop invisible characters."""
    for match in _NOT_ASCII.finditer(text):
        char = match[0]
        if unicodedata.category(char) == "Cf":
            replacement = ""
        elif char.isdecimal():
            replacement = str(unicodedata.decimal(char))
        else:
            replacement = HOMOGLYPH_MAP.get(char) or unicodedata.normalize("NFKC", char)
        if replacement.isascii():
            yield *match.span(), replacement


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits, e.g. "plus one five 5" to "+15 5"."""
    for number in _SPELLED_NUMBER.finditer(text):
        parts = [
            (part.span(), (part[1] or "").casefold())
            for part in _SPELLED_PART.finditer(text, *number.span())
        ]
        if any(name not in AMBIGUOUS_NAMES for _, name in parts):
            yield from (
                (*span, DIGITS.get(name, name) if name else "+") for span, name in parts
            )


def spelled_signs(text: str) -> Iterator[Edit]:
    """Turn "jo [at] example dot org" into "jo@example.org", and "10[.]0[.]0[.]1" into "10.0.0.1"."""
    for address in _EMAIL_ADDRESS.finditer(text):
        for separator in _EMAIL_SEPARATOR.finditer(text, *address.span()):
            yield *separator.span(), "@" if separator["at"] else "."


# Each transducer runs on the output of the previous one, which handles nested obfuscation.
TRANSDUCERS = (homoglyphs, spelled_digits, spelled_signs)


class RewrittenText:
    """Text with a transducer's edits applied. Only edited spans are tracked; offsets between them shift uniformly."""

    def __init__(self, source: str, transducer: Transducer):
        parts, source_pos, output_length = [], 0, 0
        self._starts, self._edits = [0], [(0, 0, 0)]
        for start, end, replacement in transducer(source):
            parts += [source[source_pos:start], replacement]
            self._starts.append(output_length + start - source_pos)
            source_pos = end
            output_length = self._starts[-1] + len(replacement)
            self._edits.append((output_length, start, end))
        self.text = "".join([*parts, source[source_pos:]])

    def _origin(self, position: int) -> tuple[int, int]:
        replacement_end, start, end = self._edits[
            bisect_right(self._starts, position) - 1
        ]
        source_pos = end + position - replacement_end
        return (
            (start, end) if position < replacement_end else (source_pos, source_pos + 1)
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that corresponds to ``text[start:end]``."""
        return self._origin(start)[0], self._origin(end - 1)[1]
