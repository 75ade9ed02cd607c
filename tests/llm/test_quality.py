import numpy as np
import pytest

from docloom.llm import queries
from docloom.llm.quality import (
    ABSTAIN,
    GOOD,
    JUNK,
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from docloom.operators.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_document_rows,
    data_dir,
    documents,
    generate_text,
    run_duckdb_query,
    split_words,
)
from tests.support import assert_rows, settings_changed


def junk(seed: int) -> str:
    """Generate low-quality text using one of three corruption methods, selected by the seed."""
    words = generate_text(seed, 80).split()
    return [
        " ### ".join(words),
        "!! ".join(words[:20] * 4).upper(),
        " ".join(sorted(words[:8] * 10)),
    ][seed % 3]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    is_good = rng.random((40_000, 1)) < 0.7
    good_accuracy = np.array([0.95, 0.9, 0.99, 0.7, 0.85])
    junk_accuracy = np.array([0.8, 0.6, 0.4, 0.9, 0.75])
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, good_accuracy, junk_accuracy
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, JUNK),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    estimates = [model.good_share, *model.right_on_good, *model.right_on_junk]
    np.testing.assert_allclose(
        estimates, [0.7, *good_accuracy, *junk_accuracy], atol=0.02
    )


def test_query_agrees_with_held_out_labels(spark):
    kept_by_id = dict(
        queries.quality_scores(spark, data_dir("sf0.01"))
        .select("doc_id", "kept")
        .collect()
    )
    labels = run_duckdb_query("SELECT doc_id, quality FROM labels", data_dir("sf0.01"))
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if quality]) >= 0.99
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if not quality])
        <= 0.02
    )


def test_model_generalizes_from_small_sample_of_heavily_duplicated_corpus(spark):
    texts = [
        *(generate_text(n, 80) for n in range(240)),
        *map(junk, range(60)),
        *[junk(0)] * 600,
    ]
    model = fit_quality_model(documents(spark, list(enumerate(texts))), sample_size=150)
    held_out_rows = [
        (n, junk(n) if n % 2 else generate_text(n, 80)) for n in range(1000, 1060)
    ]
    scored_df = score_quality(documents(spark, held_out_rows), model).select(
        "doc_id", "kept"
    )
    assert_rows(scored_df, [(n, n % 2 == 0) for n, _ in held_out_rows])


def test_drops_only_texts_without_words_from_clean_corpus(spark):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, 1 + n)) for n in range(200))]
    assert_rows(
        drop_low_quality(documents(spark, rows)),
        to_document_rows([row for row in rows if split_words(row[1])]),
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "16000"])
def test_drops_low_quality_rows_when_broadcast_limit_is_exceeded(
    spark, broadcast_limit
):
    good = [
        *((n, generate_text(n, 80)) for n in range(240)),
        (None, generate_text(0, 80)),
        (1, generate_text(1, 80)),
    ]
    docs = documents(
        spark, [*good, *((n, junk(n)) for n in range(60)), (None, junk(0)), (2, None)]
    )
    with settings_changed(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert_rows(drop_low_quality(docs), to_document_rows(good))
