import random
from functools import cache

import regex

from docloom.functions.unicode_words import split_long_tokens, token_type, unicode_words
from docloom.plans.text import unicode_word_tokens
from tests.support import apply_column_function, assert_rows

CLASSES = (
    "ALetter Hebrew_Letter Numeric Katakana ExtendNumLet MidLetter MidNum MidNumLet Single_Quote Double_Quote "
    "Extend Format ZWJ"
).split()
LETTERS = {"ALetter", "Hebrew_Letter"}
WORDLIKE = LETTERS | {"Numeric", "Katakana"}


@cache
def word_break(character: str) -> str:
    return next(
        (
            name
            for name in CLASSES
            if regex.match(rf"\p{{Word_Break={name}}}", character)
        ),
        "Other",
    )


def is_mid_word_punctuation(left: str, middle: str, right: str) -> bool:
    if (
        middle in ("MidLetter", "MidNumLet", "Single_Quote")
        and {left, right} <= LETTERS
    ):
        return True
    if middle in ("MidNum", "MidNumLet", "Single_Quote") and left == right == "Numeric":
        return True
    return middle == "Double_Quote" and left == right == "Hebrew_Letter"


def is_word_break_prohibited(before: str, left: str, right: str, after: str) -> bool:
    """Return whether UAX #29 rules WB5 to WB13b prohibit a word break between `left` and `right`."""
    pair = {left, right}
    return (
        pair <= LETTERS | {"Numeric"}
        or pair == {"Katakana"}
        or ("ExtendNumLet" in pair and pair <= WORDLIKE | {"ExtendNumLet"})
        or (left, right) == ("Hebrew_Letter", "Single_Quote")
        or is_mid_word_punctuation(before, left, right)
        or is_mid_word_punctuation(left, right, after)
    )


def segment_words_uax29(text: str) -> list[str]:
    """Return the segments containing a letter or digit, using UAX #29 rules and the Unicode Word_Break property."""
    clusters = []
    for character in " " + text:
        if word_break(character) in ("Extend", "Format", "ZWJ"):
            clusters[-1] += character
        else:
            clusters.append(character)
    classes = ["Other", *(word_break(cluster[0]) for cluster in clusters), "Other"]
    segments = [""]
    for index, cluster in enumerate(clusters[1:]):
        if is_word_break_prohibited(*classes[index : index + 4]):
            segments[-1] += cluster
        else:
            segments.append(cluster)
    return [segment for segment in segments if WORDLIKE & set(map(word_break, segment))]


def test_unicode_words_match_uax29_on_generated_text(spark):
    rng = random.Random(1)
    alphabets = ["aZяЁİΣ한ب𐐀ア1٣_‿:·,;.’'- ́­​²", 'aאב1"._ ְ']
    texts = {
        "".join(rng.choices(alphabet, k=10))
        for alphabet in alphabets
        for _ in range(10_000)
    }
    assert apply_column_function(spark, unicode_words, texts) == {
        text: segment_words_uax29(text) for text in texts
    }


def test_tokenizes_unspaced_scripts_emoji_and_long_words(spark):
    expected = {
        "The 2 QUICK Brown-Foxes, the dog's bone.": [
            "The",
            "2",
            "QUICK",
            "Brown",
            "Foxes",
            "the",
            "dog's",
            "bone",
        ],
        "12,500.5 v2.x ___": ["12,500.5", "v2", "x"],
        "東京のタワー": ["東", "京", "の", "タワー"],
        "ภาษาไทย ๑๒": ["ภาษาไทย", "๑๒"],
        "👩🏽‍🚀😀😀 🇫🇷🇩🇪 #️⃣ #": ["👩🏽‍🚀", "😀", "😀", "🇫🇷", "🇩🇪", "#️⃣"],
        "a" * 600 + " b": ["a" * 255, "a" * 255, "a" * 90, "b"],
        "a" * 254 + ".b": ["a" * 254, "b"],
        "_" * 200_000: [],
    }
    assert (
        apply_column_function(
            spark, lambda text: split_long_tokens(unicode_words(text)), expected
        )
        == expected
    )


def test_token_types(spark):
    expected = {
        "élan": "ALPHANUM",
        "2nd": "ALPHANUM",
        "1_000.5": "NUM",
        "한국어": "HANGUL",
        "タワー": "KATAKANA",
        "の": "HIRAGANA",
        "東": "IDEOGRAPHIC",
        "ไทย": "SOUTHEAST_ASIAN",
        "1️⃣": "EMOJI",
        "🇫🇷": "EMOJI",
    }
    assert apply_column_function(spark, token_type, expected) == expected


def test_unicode_word_tokens(spark, data):
    texts = [
        (row["id"], field, row[field])
        for row in data.rows("film_work")
        for field in ("title", "description")
    ]
    texts += [(row["id"], "full_name", row["full_name"]) for row in data.rows("person")]
    words = unicode_word_tokens(spark, data.dir).filter(
        "token_type IN ('ALPHANUM', 'NUM', 'HANGUL', 'KATAKANA')"
    )
    expected = [
        (key, field, word)
        for key, field, text in texts
        for word in segment_words_uax29(text or "")
    ]
    chunks = [
        (key, field, word[pos : pos + 255])
        for key, field, word in expected
        for pos in range(0, len(word), 255)
    ]
    assert_rows(words.select("id", "field", "token"), chunks)
