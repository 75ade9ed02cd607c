"""Unicode word segmentation (UAX #29), matching a search server's standard tokenizer.

Java regexes do not support the Word_Break property, so its character classes are built from general
categories, scripts and short lists of code points, as defined in UAX #29.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    exists,
    flatten,
    length,
    lit,
    regexp_extract_all,
    transform,
    when,
)

MAX_TOKEN_LENGTH = 255


def _build_code_point_pattern(ranges: str) -> str:
    return "".join(
        "-".join(rf"\x{{{code_point}}}" for code_point in span.split("-"))
        for span in ranges.split()
    )


def _build_script_pattern(scripts: str) -> str:
    return "".join(rf"\p{{sc={script}}}" for script in scripts.split())


# Punctuation allowed within a word: between letters, between digits, and in either context.
_MID_LETTER = _build_code_point_pattern("003A 00B7 02D7 0387 05F4 2027 FE13 FE55 FF1A")
_MID_NUMBER = _build_code_point_pattern(
    "002C 003B 037E 0589 060C 060D 066C 07F8 2044 FE10 FE14 FE50 FE54 FF0C FF1B"
)
_MID_NUM_LETTER = _build_code_point_pattern("0027 002E 2018 2019 2024 FE52 FF07 FF0E")

# The Extended_Pictographic property of Unicode's emoji data.
_PICTOGRAPHS = _build_code_point_pattern(
    "00A9 00AE 203C 2049 2122 2139 2194-2199 21A9-21AA 231A-231B 2328 2388 23CF 23E9-23F3 23F8-23FA 24C2 "
    "25AA-25AB 25B6 25C0 25FB-25FE 2600-2605 2607-2612 2614-2685 2690-2705 2708-2712 2714 2716 271D 2721 "
    "2728 2733-2734 2744 2747 274C 274E 2753-2755 2757 2763-2767 2795-2797 27A1 27B0 27BF 2934-2935 "
    "2B05-2B07 2B1B-2B1C 2B50 2B55 3030 303D 3297 3299 1F000-1F0FF 1F10D-1F10F 1F12F 1F16C-1F171 "
    "1F17E-1F17F 1F18E 1F191-1F19A 1F1AD-1F1E5 1F201-1F20F 1F21A 1F22F 1F232-1F23A 1F23C-1F23F 1F249-1F3FA "
    "1F400-1F53D 1F546-1F64F 1F680-1F6FF 1F774-1F77F 1F7D5-1F7FF 1F80C-1F80F 1F848-1F84F 1F85A-1F85F "
    "1F888-1F88F 1F8AE-1F8FF 1F90C-1F93A 1F93C-1F945 1F947-1FAFF 1FC00-1FFFD"
)

# Combining marks and format characters, except the zero-width space, attach to the preceding character.
_EXTEND_OR_FORMAT = r"[\p{M}\p{Cf}&&[^\x{200B}]]"
_TRAILING_MARKS = f"{_EXTEND_OR_FORMAT}*+"

_DIGIT = r"[\p{Nd}\x{066B}]"
_CONNECTOR = r"[\p{Pc}\x{202F}]"
_HAN = _build_script_pattern("Han")
_HIRAGANA = _build_script_pattern("Hiragana")
_HANGUL = _build_script_pattern("Hangul")
_KATAKANA = f"[{_build_script_pattern('Katakana')}{_build_code_point_pattern('3031-3035 309B-309C 30A0 30FC FF70')}]"
_HEBREW = rf"[{_build_script_pattern('Hebrew')}&&\p{{Lo}}]"
_UNSPACED_SCRIPTS = _build_script_pattern(
    "Thai Lao Myanmar Khmer Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Ahom"
)
_UNSPACED = rf"[{_UNSPACED_SCRIPTS}&&[\p{{L}}\p{{M}}]]"
_NON_LETTER = rf"\p{{IsIdeographic}}\p{{M}}{_KATAKANA}{_HIRAGANA}{_UNSPACED_SCRIPTS}"
# The Latin and Cyrillic ranges are only an optimization: they skip the script lookups for most characters.
_LETTER = rf"[a-zA-Zа-яА-Я[\p{{IsAlphabetic}}\x{{05F3}}&&[^{_NON_LETTER}]]]"

_WORD_UNIT = "|".join(
    (
        rf"(?=[\x{{05D0}}-\x{{FB4F}}]){_HEBREW}{_TRAILING_MARKS}(?:'{_TRAILING_MARKS}|\"{_TRAILING_MARKS}(?={_HEBREW}))",
        f"{_LETTER}{_TRAILING_MARKS}(?:[{_MID_LETTER}{_MID_NUM_LETTER}]{_TRAILING_MARKS}(?={_LETTER}))?+",
        f"{_DIGIT}{_TRAILING_MARKS}(?:[{_MID_NUMBER}{_MID_NUM_LETTER}]{_TRAILING_MARKS}(?={_DIGIT}))?+",
    )
)
_RUN = f"(?:(?:{_WORD_UNIT})++|(?:{_KATAKANA}{_TRAILING_MARKS})++)"
_CONNECTORS = f"(?:{_CONNECTOR}{_TRAILING_MARKS})++"
_WORD = f"(?:(?<!{_CONNECTOR}){_CONNECTORS})?+{_RUN}(?:{_CONNECTORS}{_RUN}?+)*+"

_SKIN_TONES = _build_code_point_pattern("1F3FB-1F3FF")
_EMOJI_ELEMENT = f"[{_PICTOGRAPHS}{_SKIN_TONES}]{_TRAILING_MARKS}(?:[{_SKIN_TONES}]{_TRAILING_MARKS})?+"
_KEYCAP = rf"[0-9#*]\x{{FE0F}}?\x{{20E3}}{_TRAILING_MARKS}"
_FLAG = f"(?:[{_build_code_point_pattern('1F1E6-1F1FF')}]{_TRAILING_MARKS}){{2}}"
_EMOJI = rf"{_EMOJI_ELEMENT}(?:(?<=\x{{200D}}){_EMOJI_ELEMENT})*+|{_KEYCAP}|{_FLAG}"

# Fast path for the common case of plain letters before a space. The general rule gives the same match, but is slower.
_PLAIN_WORD = r"(?>[a-zA-Zа-яА-Я]+)(?=[.,]? |\z)"

WORD_PATTERN = rf"(?=\S)(?:{_PLAIN_WORD}|{_WORD}|{_EMOJI}|(?:{_UNSPACED}{_TRAILING_MARKS})++|[{_HAN}{_HIRAGANA}]{_TRAILING_MARKS})"

# Token types reported by the tokenizer, mapped to regexes that match the whole token. The default is ALPHANUM.
_TOKEN_TYPES = {
    "EMOJI": _EMOJI,
    "NUM": f"[{_DIGIT}{_CONNECTOR}{_MID_NUMBER}{_MID_NUM_LETTER}{_EXTEND_OR_FORMAT}]++",
    "HANGUL": f"[{_HANGUL}{_EXTEND_OR_FORMAT}]++",
    "KATAKANA": f"[{_KATAKANA}{_EXTEND_OR_FORMAT}]++",
    "SOUTHEAST_ASIAN": f"[{_UNSPACED}{_EXTEND_OR_FORMAT}]++",
    "IDEOGRAPHIC": f"(?!{_LETTER}){_HAN}{_TRAILING_MARKS}",
    "HIRAGANA": f"{_HIRAGANA}{_TRAILING_MARKS}",
}

_JOINER = f"[{_MID_LETTER}{_MID_NUMBER}{_MID_NUM_LETTER}]"
_TOKEN_CHUNK = (
    f"(?!{_JOINER}|{_EXTEND_OR_FORMAT}).{{1,{MAX_TOKEN_LENGTH}}}(?<!{_JOINER})"
)


def unicode_words(text: Column) -> Column:
    """Extract words, numbers, emoji and ideographs from text, without normalization or a length limit."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_long_tokens(tokens: Column) -> Column:
    """Split tokens longer than 255 characters into chunks, dropping punctuation at chunk boundaries."""

    def is_too_long(token: Column) -> Column:
        return length(token) > MAX_TOKEN_LENGTH

    def split_token(token: Column) -> Column:
        return when(
            is_too_long(token), regexp_extract_all(token, lit(_TOKEN_CHUNK), 0)
        ).otherwise(array(token))

    return when(
        exists(tokens, is_too_long), flatten(transform(tokens, split_token))
    ).otherwise(tokens)


def token_type(token: Column) -> Column:
    type_expr = when(token.rlike("^[a-zA-Zа-яА-Я]"), "ALPHANUM")
    for type_name, pattern in _TOKEN_TYPES.items():
        type_expr = type_expr.when(token.rlike(rf"\A(?:{pattern})\z"), type_name)
    return type_expr.otherwise("ALPHANUM")
