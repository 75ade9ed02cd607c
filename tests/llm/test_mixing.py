import numpy as np
import pytest

from docloom.llm import queries
from docloom.llm.mixing import (
    DomainClassifier,
    fit_sampling_rates,
    compute_mixing_rates,
    resample,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_document_rows,
    data_dir,
    documents,
    generate_text,
    run_duckdb_query,
    split_words,
)
from tests.support import assert_rows, collect_rows

EXAMPLES = [
    *(
        (generate_text(n, 200, domain), domain)
        for n in range(9)
        for domain in ("sea", "moon")
    ),
    (None, "sea"),
    ("x", None),
]


def create_examples_df(spark, rows=EXAMPLES):
    return spark.createDataFrame(rows, "text string, domain string")


def expected_tokens(rows: list[dict]) -> np.ndarray:
    return sum(
        row["rate"] * row["n_tokens"] * np.array(row["posteriors"]) for row in rows
    )


def test_query_meets_target_shares_and_predicts_language_of_unlabelled_documents(spark):
    rows = collect_rows(queries.domain_mix(spark, data_dir("sf0.01")))
    shares = expected_tokens(rows) / sum(row["n_tokens"] for row in rows)
    np.testing.assert_allclose(
        shares, list(queries.DOMAIN_TARGETS.values()), atol=0.002
    )
    assert all(
        0 <= row["rate"] <= 4 and abs(row["n_copies"] - row["rate"]) < 1 for row in rows
    )

    domains = {row["doc_id"]: row["domain"] for row in rows}
    unlabelled = run_duckdb_query(
        "SELECT doc_id, lang FROM documents ANTI JOIN labels USING (doc_id)",
        data_dir("sf0.01"),
    )
    assert (
        np.mean(
            [
                domains[doc_id] == lang
                for doc_id, lang in unlabelled
                if domains[doc_id] != queries.JUNK_DOMAIN
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "shares", [[0.25, 0.3, 0.45], [0.0, 0.05, 0.95]], ids=["reachable", "out of reach"]
)
def test_sampling_rates_match_least_squares_for_soft_memberships(spark, shares):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 200)
    n_tokens = rng.integers(1, 500, 200)
    available_tokens = n_tokens @ posteriors
    reference_rates = np.ones(200)
    for _ in range(5000):
        residuals = (
            np.array(shares) * n_tokens.sum()
            - (reference_rates * n_tokens) @ posteriors
        )
        reference_rates = np.clip(
            reference_rates + 0.2 * posteriors @ (residuals / available_tokens), 0, 3
        )

    rows = zip(n_tokens.tolist(), posteriors.tolist())
    memberships = spark.createDataFrame(
        rows, "n_tokens bigint, posteriors array<double>"
    ).cache()
    actual = collect_rows(
        memberships.withColumn(
            "rate",
            fit_sampling_rates(memberships, shares, token_share=1.0, max_rate=3.0),
        )
    )
    assert all(0 <= row["rate"] <= 3 for row in actual)
    np.testing.assert_allclose(
        expected_tokens(actual),
        (reference_rates * n_tokens) @ posteriors,
        atol=0.01 * n_tokens.sum(),
    )


def test_edge_case_rows_are_counted_and_resampled_by_rate(spark, as_if_huge):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 900, "moon" if n % 4 else "sea")) for n in range(100)),
    ]
    docs = documents(spark, rows)
    rates = compute_mixing_rates(
        docs, create_examples_df(spark), {"sea": 3, "moon": 2, "without examples": 5}
    )
    rate_rows = collect_rows(rates)
    assert_rows(
        rates.select("doc_id", "n_tokens"),
        [(doc_id, len(split_words(text))) for doc_id, text in rows],
    )
    shares = expected_tokens(rate_rows) / sum(row["n_tokens"] for row in rate_rows)
    np.testing.assert_allclose(shares, [0.6, 0.4, 0], atol=0.005)

    keys = collect_rows(
        docs.selectExpr("doc_id", "text", "xxhash64(coalesce(text, '')) AS text_hash")
    )
    n_copies = {tuple(row["key"].values()): row["n_copies"] for row in rate_rows}
    expected_rows = [
        (key["doc_id"], key["text"])
        for key in keys
        for _ in range(n_copies[key["doc_id"], key["text_hash"]])
    ]
    assert_rows(resample(docs, rates), to_document_rows(expected_rows))


def test_rates_are_uniform_without_training_examples(spark):
    rates = compute_mixing_rates(
        documents(spark, EDGE_CASE_ROWS[:-2]),
        create_examples_df(spark, []),
        {"sea": 3, "moon": 1},
        token_share=0.5,
    )
    assert_rows(
        rates.select("posteriors", "domain", "rate").distinct(),
        [([0.5, 0.5], "sea", 0.5)],
    )
    with pytest.raises(ValueError, match="weights"):
        compute_mixing_rates(
            documents(spark, []), create_examples_df(spark), {"sea": 0}
        )


def test_prediction_avoids_python_udfs_and_aggregates_before_shuffle(spark, capsys):
    docs = queries.read_corpus_table(spark, data_dir(), "documents")
    DomainClassifier.fit(create_examples_df(spark), ["sea", "moon"]).predict(
        docs
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and "partial_sum" in plan
        and "SortMergeJoin" not in plan
    )
