import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from statistics import fmean

import pytest

from docloom.operators import synonyms
from docloom.operators.prediction import predict_missing_values, with_bias
from docloom.operators.topics import discover_topics
from docloom.plans import learning
from tests.conftest import HUGE_DATA_CONF
from tests.support import (
    Dataset,
    assert_rows,
    day,
    collect_ids,
    collect_rows,
    settings_changed,
)

RECENT = datetime(2023, 6, 1, tzinfo=UTC)
THEMES = {"sea": 3.0, "moon": 5.0, "лес": 8.0}


def generate_themed_tables(n_films: int = 600) -> dict[str, list[tuple]]:
    """Generate synthetic films whose theme determines their genre, rating and about a third of their description."""
    rng, films, links = random.Random(1), [], []
    for i in range(n_films):
        theme = rng.choice([*THEMES])
        words = (
            f"{rng.choice([theme, 'any', 'any'])}_{rng.randrange(12)}"
            for _ in range(30)
        )
        rating = THEMES[theme] + rng.uniform(-1, 1)
        films.append(
            (
                f"{theme}_f{i}",
                None,
                " ".join(words),
                rating,
                RECENT if i % 4 == 0 else day(1),
            )
        )
        links.append((f"{theme}_f{i}", theme))
    films += [("blank", None, None, None, None), ("wild", "", "unheard", 74.0, day(1))]
    return {
        "film_work": films,
        "genre": [(theme, theme, None) for theme in THEMES],
        "genre_film_work": links,
    }


@pytest.fixture(scope="module")
def themed(tmp_path_factory) -> Dataset:
    return Dataset.write(tmp_path_factory.mktemp("themed"), **generate_themed_tables())


def get_theme(name: str) -> str:
    return name.partition("_")[0]


def is_before_training_end(film: dict) -> bool:
    return film["updated_at"] is not None and film["updated_at"] < learning.TRAINING_END


def test_predicts_genres_without_label_leakage(spark, themed, tmp_path):
    predictions = learning.genre_suggestion(spark, themed.dir)
    assert (
        fmean(row["correct"] for row in collect_rows(predictions) if row["has_genre"])
        > 0.95
    )

    tables = generate_themed_tables()
    scored_ids = set(collect_ids(predictions))
    links = [
        (film, "sea" if film in scored_ids else genre)
        for film, genre in tables["genre_film_work"]
    ]
    rerun = learning.genre_suggestion(
        spark, Dataset.write(tmp_path, **tables | {"genre_film_work": links * 2}).dir
    )
    assert_rows(rerun.drop("correct"), collect_rows(predictions.drop("correct")))


def test_predicts_ratings_without_label_leakage(spark, themed, tmp_path):
    predictions = collect_rows(learning.rating_estimate(spark, themed.dir))
    assert (
        fmean(
            abs(row["known_rating"] - row["estimated_rating"])
            for row in predictions
            if row["known_rating"]
        )
        < 0.7
    )

    tables = generate_themed_tables()
    tables["film_work"] = [
        (*film[:3], 0.5, RECENT) if film[-1] == RECENT else film
        for film in tables["film_work"]
    ]
    tables["genre_film_work"] *= 2
    rerun = learning.rating_estimate(spark, Dataset.write(tmp_path, **tables).dir).drop(
        "known_rating"
    )
    assert_rows(rerun, [(row["id"], row["estimated_rating"]) for row in predictions])


def check_genre_suggestion(spark, data) -> int:
    labels = defaultdict(set)
    for row in data.rows("film_genres"):
        labels[row["id"]].add(row["genre"])
    train_ids = {
        film["id"]
        for film in data.rows("film_work")
        if is_before_training_end(film) and labels[film["id"]]
    }
    train_label_counts = Counter(label for film in train_ids for label in labels[film])
    actual = collect_rows(learning.genre_suggestion(spark, data.dir))

    expected_ids = [
        film["id"]
        for film in data.rows("film_work")
        if train_ids and film["id"] not in train_ids
    ]
    assert sorted(row["id"] for row in actual) == sorted(expected_ids)
    for film, has_genre, genre, confidence, correct in (row.values() for row in actual):
        assert genre in train_label_counts and 0 <= confidence <= 1
        assert (has_genre, correct) == (
            (True, genre in labels[film]) if labels[film] else (False, None)
        )
    if len(train_ids) >= 1000:
        majority_class = train_label_counts.most_common(1)[0][0]
        assert (
            fmean(
                row["correct"] - (majority_class in labels[row["id"]])
                for row in actual
                if row["has_genre"]
            )
            >= 0.1
        )
    return len(train_ids)


def check_rating_estimate(spark, data) -> int:
    films = data.rows("film_work")
    labels = {
        film["id"]: film["rating"]
        for film in films
        if film["rating"] is not None and 0 <= film["rating"] <= 10
    }
    train_ids = {
        film["id"]
        for film in films
        if is_before_training_end(film) and film["id"] in labels
    }
    actual = [
        tuple(row.values())
        for row in collect_rows(learning.rating_estimate(spark, data.dir))
    ]

    expected = [
        (film["id"], labels.get(film["id"]))
        for film in films
        if train_ids and film["id"] not in train_ids
    ]
    assert_rows([row[:2] for row in actual], expected)
    assert all(0 <= estimate <= 10 for *_, estimate in actual)
    if len(train_ids) >= 1000:
        train_mean = fmean(map(labels.get, train_ids))
        rated = [row for row in actual if row[1] is not None]
        mse = fmean((label - estimate) ** 2 for _, label, estimate in rated)
        assert mse <= 0.95**2 * fmean(
            (label - train_mean) ** 2 for _, label, _ in rated
        )
    return len(train_ids)


@pytest.mark.parametrize("check", [check_genre_suggestion, check_rating_estimate])
def test_scores_every_film_outside_training_set(spark, data, check):
    check(spark, data)


@pytest.mark.parametrize("check", [check_genre_suggestion, check_rating_estimate])
def test_beats_constant_baseline_with_1000_training_examples(spark, datasets, check):
    assert check(spark, datasets("sf0.01")) >= 1000


def test_each_of_1000_features_affects_prediction(spark):
    films = spark.range(41_000).selectExpr("CAST(id AS STRING) AS id", "id AS n")
    features = with_bias(
        films.selectExpr("id", "concat('w', n % 1000) AS feature"), films
    )
    labels = films.selectExpr(
        "id", "CASE WHEN n >= 1000 THEN 2D + 6 * (n % 2) END AS value"
    )
    errors = [
        abs(row["estimate"] - 2 - 6 * (int(row["id"]) % 2))
        for row in collect_rows(predict_missing_values(features, labels))
    ]
    assert len(errors) == 1000 and sum(error < 1 for error in errors) > 990


def test_top_topic_term_matches_film_theme(spark, themed):
    actual = {
        row["id"]: row
        for row in collect_rows(
            learning.description_topics(spark, themed.dir, n_topics=6)
        )
    }
    assert (
        actual.pop("blank")["topic"] is None and actual.pop("wild")["topic"] is not None
    )
    assert (
        fmean(
            get_theme(row["topic_terms"][0]) == get_theme(film)
            for film, row in actual.items()
        )
        > 0.95
    )


def test_topics_cover_rare_terms_and_are_independent_of_partitioning(spark):
    common = spark.range(60_000).selectExpr(
        "concat('f', id % 1500) AS id", "concat('t', pmod(hash(id), 9000)) AS term"
    )
    terms = common.union(spark.createDataFrame([("rare", "once")], common.schema))
    results = []
    for n_partitions, conf in ((2, {}), (7, HUGE_DATA_CONF)):
        with settings_changed(
            spark, conf | {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            results.append(
                collect_rows(discover_topics(terms.repartition(n_partitions), 5))
            )
    assert_rows(*results)
    assert len(results[0]) == 1501 and {row["topic"] for row in results[0]} == set(
        range(5)
    )


def test_topic_discovery_shuffles_fewer_rows_than_input(spark, as_if_huge, task_total):
    terms = spark.range(100_000).selectExpr(
        "concat('f', id DIV 100) AS id", "concat('t', pmod(hash(id), 400)) AS term"
    )
    assert (
        task_total(
            "Shuffle Records Written", lambda: collect_rows(discover_topics(terms, 3))
        )
        < 80_000
    )


def test_description_topics_returns_one_row_per_film(spark, data):
    films = learning.description_topics(spark, data.dir).select("id")
    assert_rows(films, [(film["id"],) for film in data.rows("film_work")])


def test_synonyms_have_same_theme(spark, themed):
    actual = [
        row
        for row in collect_rows(learning.learned_synonyms(spark, themed.dir))
        if get_theme(row["term"]) in THEMES
    ]
    assert len({row["term"] for row in actual}) == 12 * len(THEMES)
    assert all(get_theme(row["term"]) == get_theme(row["synonym"]) for row in actual)


def test_finds_rare_synonym_pair(spark, tmp_path):
    words = ["sofa", "couch"] * 4
    rare_term_films = [
        (f"r{n}", None, f"red velvet {word} dusty parlour", None, None)
        for n, word in enumerate(words)
    ]
    data = Dataset.write(
        tmp_path, film_work=[*generate_themed_tables()["film_work"], *rare_term_films]
    )
    top_synonyms = learning.learned_synonyms(spark, data.dir).filter(
        "place = 1 AND term IN ('sofa', 'couch')"
    )
    assert_rows(
        top_synonyms.select("term", "synonym"), [("sofa", "couch"), ("couch", "sofa")]
    )


def test_synonyms_exclude_self_and_are_ranked_by_similarity(spark, data):
    scores = defaultdict(list)
    for term, rank, synonym, similarity in sorted(
        learning.learned_synonyms(spark, data.dir).collect()
    ):
        scores[term].append(similarity)
        assert (
            synonym != term
            and rank == len(scores[term]) <= 5
            and 0.4 <= similarity == min(scores[term])
        )


def test_similar_terms_in_oversized_bucket_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(synonyms, "BUCKET_TERMS", 40)
    rng = random.Random(1)
    vectors = {
        f"t{i:03}": [rng.randint(1, 30) ** 3 for _ in range(6)] for i in range(300)
    }
    norms = {
        term: math.hypot(*vector, synonyms.SHRINKAGE)
        for term, vector in vectors.items()
    }
    expected = []
    for term, vector in vectors.items():
        cosines = {
            other: round(
                math.sumprod(vector, vectors[other]) / norms[term] / norms[other], 6
            )
            for other in vectors
            if other != term
        }
        top_k = enumerate(sorted(cosines, key=lambda other: -cosines[other])[:4], 1)
        expected += [
            (term, rank, other, cosines[other])
            for rank, other in top_k
            if cosines[other] >= 0.7
        ]

    rows = [
        (term, *entry)
        for term, vector in vectors.items()
        for entry in enumerate(vector)
    ]
    vectors_df = spark.createDataFrame(
        rows, "term string, context bigint, weight bigint"
    )
    assert_rows(synonyms.find_similar_terms(vectors_df, 4, 0.7), expected)


def test_finds_synonyms_when_top_weighted_contexts_differ(spark):
    rng, rows, n_pairs = random.Random(1), [], 1000
    for pair in range(n_pairs):
        contexts = rng.sample(range(synonyms.DIMENSIONS), 40)
        for side, top_contexts in (("a", contexts[:8]), ("b", contexts[8:16])):
            rows += [(f"{side}{pair}", context, 11_000) for context in top_contexts]
            rows += [(f"{side}{pair}", context, 10_000) for context in contexts[16:]]
    similarity = round(
        24 * 10_000**2 / (24 * 10_000**2 + 8 * 11_000**2 + synonyms.SHRINKAGE**2), 6
    )
    expected = [
        (f"{left}{n}", 1, f"{right}{n}", similarity)
        for n in range(n_pairs)
        for left, right in ("ab", "ba")
    ]
    vectors_df = spark.createDataFrame(
        rows, "term string, context bigint, weight bigint"
    )
    assert_rows(synonyms.find_similar_terms(vectors_df, 5, 0.4), expected)


def test_shuffle_size_does_not_scale_with_bucket_count(spark, task_total, monkeypatch):
    rng = random.Random(1)
    shuffle_bytes = []
    results = []
    rows = [
        (f"t{n}", rng.randrange(80), rng.randrange(1, 20 * n))
        for n in [*range(1, 601)] * 30
    ]
    vectors_df = spark.createDataFrame(
        rows, "term string, context bigint, weight bigint"
    )
    for bucket_size in (600, 15):
        monkeypatch.setattr(synonyms, "BUCKET_TERMS", bucket_size)
        shuffle_bytes.append(
            task_total(
                "Shuffle Bytes Written",
                lambda: results.append(
                    collect_rows(synonyms.find_similar_terms(vectors_df, 3, 0.4))
                ),
            )
        )
    assert_rows(*results)
    assert results[0] and shuffle_bytes[1] < 1.5 * shuffle_bytes[0]
