"""Character-level reference text analyzer, based on the published algorithms and using no regular expressions."""

import unicodedata
from functools import cache


def _is_word_character(char: str) -> bool:
    return char == "_" or unicodedata.category(char)[0] in "LN"


def tokens(text: str | None) -> list[str]:
    result, token = [], ""
    padded = (text or "") + "  "
    for char, next_char in zip(padded, padded[1:]):
        if _is_word_character(char):
            token += char.lower()[0]
        elif token and char in "'’." and _is_word_character(next_char):
            token += char
        elif token:
            result.append(token)
            token = ""
    return result


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _longest_suffix(word: str, suffixes) -> str:
    return max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )


def _parse_rules(text: str) -> dict[str, str]:
    return dict(rule.split(">") for rule in text.split())


# Porter's rules for steps 2, 3 and 4, as suffix>replacement, with the measure that the stem must exceed.
_PORTER_STEPS = (
    (
        0,
        _parse_rules(
            "ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e ousli>ous "
            "ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive "
            "biliti>ble logi>log"
        ),
    ),
    (0, _parse_rules("icate>ic ative> alize>al iciti>ic ical>ic ful> ness>")),
    (
        1,
        _parse_rules(
            "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>"
        ),
    ),
)


def porter_stem(word: str) -> str:
    if len(word) <= 2:
        return word
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif word.endswith("s") and not word.endswith("ss"):
        word = word[:-1]

    suffix = _longest_suffix(word, ["eed", "ed", "ing"])
    stem = word.removesuffix(suffix)
    if suffix == "eed":
        word = word[:-1] if _measure(stem) > 0 else word
    elif suffix and "v" in _consonant_vowel_pattern(stem):
        word = stem
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif word[-2:] == word[-1] * 2 and _consonant_vowel_pattern(word)[-1] == "c":
            word = word if word[-1] in "lsz" else word[:-1]
        elif _measure(word) == 1 and _ends_with_cvc(word):
            word += "e"
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"

    for measure_threshold, rules in _PORTER_STEPS:
        suffix = _longest_suffix(word, rules)
        stem = word.removesuffix(suffix)
        if (
            suffix
            and _measure(stem) > measure_threshold
            and (suffix != "ion" or stem.endswith(("s", "t")))
        ):
            word = stem + rules[suffix]

    if word.endswith("e") and (
        _measure(word[:-1]) > 1
        or (_measure(word[:-1]) == 1 and not _ends_with_cvc(word[:-1]))
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


@cache
def english(word: str) -> str:
    stem = porter_stem(word)
    return stem[:-2] if stem.endswith(("'s", "’s")) else stem


# Snowball suffixes for each class, as (suffixes that must follow а or я, unconditional suffixes).
_GERUND = ("в вши вшись", "ив ивши ившись ыв ывши ывшись")
_ADJECTIVE = (
    "",
    "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею",
)
_PARTICIPLE = ("ем нн вш ющ щ", "ивш ывш ующ")
_REFLEXIVE = ("", "ся сь")
_VERB = (
    "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю",
)
_NOUN = (
    "",
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я",
)


def _without(region: str, suffixes: tuple[str, str]) -> str:
    conditional, unconditional = (group.split() for group in suffixes)
    suffix = _longest_suffix(region, conditional + unconditional)
    stem = region.removesuffix(suffix)
    return stem if suffix in unconditional or stem.endswith(("а", "я")) else region


@cache
def russian(word: str) -> str:
    pattern = "".join("v" if letter in "аеиоуыэюя" else "c" for letter in word)
    if "v" not in pattern:
        return word
    prefix = word[: pattern.index("v") + 1]
    region = word[pattern.index("v") + 1 :]
    region_starts = [
        index + 2 for index in range(len(word)) if pattern.startswith("vc", index)
    ]
    r2_start = region_starts[1] if len(region_starts) > 1 else len(word)

    if _without(region, _GERUND) != region:
        region = _without(region, _GERUND)
    else:
        region = _without(region, _REFLEXIVE)
        if _without(region, _ADJECTIVE) != region:
            region = _without(_without(region, _ADJECTIVE), _PARTICIPLE)
        elif _without(region, _VERB) != region:
            region = _without(region, _VERB)
        else:
            region = _without(region, _NOUN)
    region = region.removesuffix("и")
    if len(prefix + _without(region, ("", "ост ость"))) >= r2_start:
        region = _without(region, ("", "ост ость"))
    if region.endswith("ь"):
        return prefix + region[:-1]
    region = _without(region, ("", "ейш ейше"))
    return prefix + (region[:-1] if region.endswith("нн") else region)


class Chain:
    """Text analyzer that tokenizes, removes the given stop words and applies stemming."""

    def __init__(self, stop_words: list[dict]):
        self.english = {row["word"] for row in stop_words if row["lang"] == "en"}
        self.russian = {row["word"] for row in stop_words if row["lang"] == "ru"}

    def dropped_by(self, token: str) -> str | None:
        return (
            "en"
            if token in self.english
            else "ru" if english(token) in self.russian else None
        )

    def term(self, token: str) -> str | None:
        return None if self.dropped_by(token) else russian(english(token))

    @cache
    def terms(self, text: str | None) -> list[tuple[int, str]]:
        return [
            (pos, self.term(token))
            for pos, token in enumerate(tokens(text))
            if not self.dropped_by(token)
        ]
