import random
from collections import Counter
from itertools import product

import pytest

from docloom.functions.english import STEP_2, STEP_3, english_stem
from docloom.functions.russian import russian_stem
from docloom.functions.tokens import tokenize
from docloom.operators import analysis
from docloom.plans import text
from docloom.sources.tables import read_table
from tests.naive import text as naive
from tests.support import apply_column_function, assert_rows

# Examples from the papers that define the stemmers, with all stemming steps applied.
ENGLISH_STEMS = (
    "caresses>caress ponies>poni ties>ti caress>caress cats>cat feed>feed agreed>agre plastered>plaster bled>bled "
    "motoring>motor sing>sing conflated>conflat troubled>troubl sized>size hopping>hop tanned>tan falling>fall "
    "hissing>hiss fizzed>fizz failing>fail filing>file happy>happi sky>sky relational>relat conditional>condit "
    "rational>ration digitizer>digit vietnamization>vietnam operator>oper feudalism>feudal hopefulness>hope "
    "triplicate>triplic formative>form electrical>electr goodness>good revival>reviv allowance>allow "
    "replacement>replac agreement>agreement adoption>adopt probate>probat rate>rate cease>ceas controll>control "
    "roll>roll generalizations>gener oscillators>oscil is>is possibly>possibl apology>apolog king's>king'"
)
RUSSIAN_STEMS = (
    "война>войн войны>войн мир>мир вагонов>вагон важная>важн важнейшими>важн важничал>важнича важности>важност "
    "валялась>валя валандался>валанда павшие>павш падают>пада падение>паден пакостей>пакост пальцами>пальц "
    "памятью>памят вальдшнепа>вальдшнеп ёлки>ёлки"
)


@pytest.mark.parametrize(
    ("stem", "pairs"),
    [(english_stem, ENGLISH_STEMS), (russian_stem, RUSSIAN_STEMS)],
    ids=["en", "ru"],
)
def test_stemmers_match_published_examples(spark, stem, pairs):
    expected = dict(pair.split(">") for pair in pairs.split())
    assert apply_column_function(spark, stem, expected) == expected


def test_english_stemmer_matches_reference_on_generated_words(spark):
    stems = [
        "".join(letters)
        for size in range(5)
        for letters in product("aylt", repeat=size)
    ]
    stems += [
        "bz",
        "oxw",
        "é'",
        "𝔘a𝔘𝔘",
        "syzygy",
        "controll",
        "adopt",
        "posess",
        "a1",
        "o's",
        "ab",
        "agre",
    ]
    suffixes = [
        *STEP_2,
        *STEP_3,
        *"al ance er ible ement ment ent sion ion ou ism ate ize e l y at bl iz".split(),
        "",
    ]
    words = {
        "".join(parts)
        for parts in product(
            stems, suffixes, ["", "s", "ies", "sses", "ed", "eed", "ing"]
        )
    }
    assert apply_column_function(spark, english_stem, words) == {
        word: naive.english(word) for word in words
    }


def test_russian_stemmer_matches_reference_on_generated_words(spark):
    parts = "а я и ы е у ю о ё ь в вш н нн л ло ли й ей ейш ейше ост ость ся сь ющ щ ем ть те ми го шь к x".split()
    rng = random.Random(1)
    words = {"".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(150_000)}
    assert apply_column_function(spark, russian_stem, words) == {
        word: naive.russian(word) for word in words
    }


def test_tokenizer_matches_reference_on_generated_text(spark):
    rng = random.Random(1)
    alphabet = "aZяЁİIıΣςßẞǅ1²Ⅷ_'’..-, \ń😀𐐀東"
    texts = {"".join(rng.choices(alphabet, k=12)) for _ in range(5000)} | {
        "a." * 100_000 + "a"
    }
    assert apply_column_function(spark, tokenize, texts) == {
        value: naive.tokens(value) for value in texts
    }


@pytest.mark.parametrize("n_common", [1, 30, 1_000_000])
def test_terms_are_independent_of_broadcast_vocabulary_size(
    spark, datasets, as_if_huge, monkeypatch, n_common
):
    monkeypatch.setattr(analysis, "COMMON_TOKENS", n_common)
    data = datasets("awkward-1")
    texts = read_table(spark, data.dir, "documents")
    chain = naive.Chain(data.rows("stop_words"))
    terms = analysis.Analyzer.of(
        texts, read_table(spark, data.dir, "stop_words")
    ).terms(texts)
    assert_rows(
        terms,
        [
            (row["doc_id"], *term)
            for row in data.rows("documents")
            for term in chain.terms(row["text"])
        ],
    )


def film_tokens(data) -> dict[tuple[str, str], list[str]]:
    return {
        (film["id"], field): naive.tokens(film[field])
        for film in data.rows("film_work")
        for field in ("title", "description")
        if film[field] is not None
    }


def token_counts(data) -> Counter:
    return Counter(token for tokens in film_tokens(data).values() for token in tokens)


def test_text_tokens(spark, data):
    expected = [
        (*key, *token)
        for key, tokens in film_tokens(data).items()
        for token in enumerate(tokens)
    ]
    assert_rows(text.text_tokens(spark, data.dir), expected)


def test_stop_word_removal(spark, data):
    chain = naive.Chain(data.rows("stop_words"))
    expected = []
    stop_words = chain.english | chain.russian
    for key, tokens in film_tokens(data).items():
        retained_tokens = {
            pos: token for pos, token in enumerate(tokens) if token not in stop_words
        }
        stop_word_counts = [
            sum(token in words for token in tokens)
            for words in (chain.english, chain.russian)
        ]
        expected.append(
            (
                *key,
                list(retained_tokens.values()),
                list(retained_tokens),
                *stop_word_counts,
            )
        )
    assert_rows(text.stop_word_removal(spark, data.dir), expected)


def test_english_stems(spark, data):
    stop_words = naive.Chain(data.rows("stop_words")).english
    expected = [
        (token, naive.english(token), n)
        for token, n in token_counts(data).items()
        if token not in stop_words
    ]
    assert_rows(text.english_stems(spark, data.dir), expected)


def test_russian_stems(spark, data):
    stop_words = naive.Chain(data.rows("stop_words")).russian
    expected = [
        (token, naive.russian(token), n)
        for token, n in token_counts(data).items()
        if token not in stop_words
        and any("а" <= letter <= "я" or letter == "ё" for letter in token)
    ]
    assert_rows(text.russian_stems(spark, data.dir), expected)


def test_analyzed_vocabulary(spark, data):
    chain = naive.Chain(data.rows("stop_words"))
    name_token_counts = Counter(
        token for row in data.rows("person") for token in naive.tokens(row["full_name"])
    )
    counts = token_counts(data) + name_token_counts
    expected = [
        (token, chain.term(token), chain.dropped_by(token), n)
        for token, n in counts.items()
    ]
    assert_rows(text.analyzed_vocabulary(spark, data.dir), expected)
