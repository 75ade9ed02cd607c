"""Russian stemming as a column expression.

Implements the original Snowball Russian algorithm, in which ё is not a vowel. Every step only removes
suffixes, so the steps combine into a single regex anchored at the start of the reversed word.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, reverse

CYRILLIC_LETTER = "[а-яё]"

_VOWEL = "[аеиоуыэюя]"
_CONSONANT = "[^аеиоуыэюя]"

# The remaining stem needs a vowel for any suffix (region RV), and two closed syllables for -ость (region R2).
_HAS_VOWEL = f".*?{_VOWEL}"
_TWO_SYLLABLES = f"(?>.*?{_CONSONANT}{_VOWEL}){{2}}"


def _build_suffix_pattern(anywhere: str, after_a: str = "") -> str:
    """Build a regex that matches the longest suffix in a reversed word. ``after_a`` suffixes must follow а or я."""
    conditions = dict.fromkeys(anywhere.split(), "") | dict.fromkeys(
        after_a.split(), "[ая]"
    )
    longest_first = sorted(conditions, key=len, reverse=True)
    return f"(?:{'|'.join(f'{suffix[::-1]}(?={conditions[suffix]}{_HAS_VOWEL})' for suffix in longest_first)})"


# Suffix classes defined by the Snowball algorithm.
PERFECTIVE_GERUND = _build_suffix_pattern(
    after_a="в вши вшись", anywhere="ив ивши ившись ыв ывши ывшись"
)
ADJECTIVE = _build_suffix_pattern(
    "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
)
PARTICIPLE = _build_suffix_pattern(after_a="ем нн вш ющ щ", anywhere="ивш ывш ующ")
REFLEXIVE = _build_suffix_pattern("ся сь")
VERB = _build_suffix_pattern(
    after_a="ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
    anywhere="ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
    "ить ыть ишь ую ю",
)
NOUN = _build_suffix_pattern(
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я"
)
SUPERLATIVE = _build_suffix_pattern("ейш ейше")
DERIVATIONAL = _build_suffix_pattern("ост ость")

_STEPS = (
    f"{PERFECTIVE_GERUND}|{REFLEXIVE}?(?:{ADJECTIVE}{PARTICIPLE}?|{VERB}|{NOUN})?",
    _build_suffix_pattern("и"),
    f"{DERIVATIONAL}(?={_TWO_SYLLABLES})",
    f"{_build_suffix_pattern('ь')}|{SUPERLATIVE}?(?:н(?=н{_HAS_VOWEL}))?",
)
_REMOVABLE_SUFFIXES = f"^(?={CYRILLIC_LETTER})" + "".join(
    f"(?:{step})?" for step in _STEPS
)


def russian_stem(token: Column) -> Column:
    """Stem a lowercase token. Characters other than the Russian vowels count as consonants."""
    return reverse(regexp_replace(reverse(token), _REMOVABLE_SUFFIXES, ""))
