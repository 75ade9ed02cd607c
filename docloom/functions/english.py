"""English stemming as a column expression.

Implements M. F. Porter, "An algorithm for suffix stripping" (1980), with the author's three later
amendments. The word is reversed so that each step is a regex anchored at the start, with the stem condition
as a lookahead. Tokens are lowercase and contain no whitespace, so "Y" can safely represent a consonant y
and spaces can delimit a suffix.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    right,
    when,
)

# The suffixes of steps 2 and 3 with their replacements, and the suffixes that step 4 removes.
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"

# Conditions on the reversed stem: contains a vowel, Porter measure > 0, measure > 1, is a single short syllable.
_HAS_VOWEL = f".*?{_VOWEL}"
_MEASURE_1 = f"(?>.*?{_CONSONANT}{_VOWEL})"
_MEASURE_2 = _MEASURE_1 * 2
_SHORT_SYLLABLE = f"[^aeiouywxY]{_VOWEL}{_CONSONANT}++$"


def _build_suffix_pattern(*suffixes: str) -> str:
    """Build a regex that matches the longest suffix in a reversed word, without backtracking to a shorter one."""
    return f"(?>{'|'.join(suffix[::-1] for suffix in sorted(suffixes, key=len, reverse=True))})"


def _strip_inflection(word: Column) -> Column:
    """Apply Porter step 1 to a reversed word: plurals, -ed and -ing, and a final y."""
    ed_or_ing = f"(?!{_build_suffix_pattern('eed')}){_build_suffix_pattern('ed', 'ing')}(?={_HAS_VOWEL})"
    double_consonant = r"([^aeiouylsz])(?=\1)|Y(?=y)"
    word = regexp_replace(
        word, f"^(?:{_build_suffix_pattern('es')}(?=ss|i)|s(?!s))", ""
    )
    word = regexp_replace(
        word,
        f"^{ed_or_ing}(?={_build_suffix_pattern('at', 'bl', 'iz')}|{_SHORT_SYLLABLE})",
        "e",
    )
    word = regexp_replace(
        word, f"^(?:{ed_or_ing}(?:{double_consonant})?|d(?=ee{_MEASURE_1}))", ""
    )
    return regexp_replace(word, f"^[yY](?={_HAS_VOWEL})", "i")


def _replace_suffix(word: Column, replacements: dict[str, str]) -> Column:
    """Apply the suffix replacements of Porter step 2 or 3 to a reversed word."""
    word = regexp_replace(
        word, f"^{_build_suffix_pattern(*replacements)}(?={_MEASURE_1})", " $0 "
    )
    for suffix, replacement in replacements.items():
        word = replace(word, lit(f" {suffix[::-1]} "), lit(replacement[::-1]))
    return word


def _strip_suffix(word: Column) -> Column:
    """Apply Porter steps 4 and 5 to a reversed word: remove a suffix, then a final e, then one l of a double l."""
    suffix = f"(?!{_build_suffix_pattern('ion')}[^st]){_build_suffix_pattern(*STEP_4)}(?={_MEASURE_2})"
    final_e = f"e(?!{_SHORT_SYLLABLE})(?={_MEASURE_1})"
    double_l = f"l(?=l)(?={_MEASURE_2})"
    return regexp_replace(word, f"^(?:{suffix})?(?:{final_e})?(?:{double_l})?", "")


def english_stem(token: Column) -> Column:
    """Stem a lowercase token, then strip any possessive suffix. Characters outside a-z count as consonants.

    Stemming runs first and treats the s as a plural, so "king's" becomes "king'".
    """
    word = reverse(regexp_replace(token, f"(^|{_VOWEL})y", "$1Y"))
    word = _strip_suffix(
        _replace_suffix(_replace_suffix(_strip_inflection(word), STEP_2), STEP_3)
    )
    word = regexp_replace(word, "^s['’]", "")
    is_stemmable = (length(token) > 2) & right(token, lit(1)).between("a", "z")
    return when(is_stemmable, replace(reverse(word), lit("Y"), lit("y"))).otherwise(
        token
    )
