import numpy as np

from docloom.llm import nn_descent
from docloom.llm.nn_descent import find_similar_vectors
from tests.llm.corpora import min_component_ids
from tests.support import assert_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_links_match_brute_force_for_pairs_chains_and_cluster_larger_than_block(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(500, 32))
    angles = np.arange(8) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    neighbours = [
        centres[:120] + rng.normal(0, 0.33, (120, 32)),
        centres[499] + rng.normal(0, 0.1, (560, 32)),
    ]
    vectors = np.vstack([centres, *neighbours, chain, centres[[0] * 40]])
    labels = (np.arange(len(vectors)) % 97 == 5).astype(int)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_link = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    ids = rng.permutation(len(vectors)).tolist()

    result_df = find_similar_vectors(
        spark.createDataFrame(zip(ids, vectors.tolist(), labels.tolist()), SCHEMA)
    )
    expected = zip(ids, is_link.sum(axis=1).tolist(), min_component_ids(ids, is_link))
    assert_rows(
        result_df,
        [
            (vec_id, n_links, min_id, vec_id == min_id, 1.0)
            for vec_id, n_links, min_id in expected
        ],
    )


def test_handles_edge_case_vectors(spark, as_if_huge):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    isolated = [
        *((100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (20, [1.0, 0.0], None),
    ]
    isolated += [
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
        (None, [0.0, 1.0], 1),
    ]
    linked = [
        *[(1, [1.0, 0.0], 1)] * 2,
        (2, [1e300, -0.0], 1),
        (3, [1e-300, 0.0], 1),
        (None, [9.0, 1.0], 1),
    ]
    df = spark.createDataFrame(isolated + linked, SCHEMA).selectExpr(
        "*", "'mine' AS node", "'mine' AS usable"
    )
    expected = [
        *((row[0], 0, row[0], True) for row in isolated),
        *((row[0], 4, 1, row[0] == 1) for row in linked),
    ]
    assert_rows(find_similar_vectors(df).drop("audited_recall"), expected)


def test_recall_is_null_without_true_links(spark):
    df = spark.createDataFrame(
        [(n, vector, 1) for n, vector in enumerate(np.eye(20).tolist())], SCHEMA
    )
    assert_rows(
        find_similar_vectors(df).select("n_links", "audited_recall").distinct(),
        [(0, None)],
    )


def test_audit_sample_grows_until_rare_missed_link_is_detected(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(300, 32))
    vectors[1] = vectors[0] + 0.01
    original_round = nn_descent._round
    monkeypatch.setattr(
        nn_descent, "_round", lambda *args: original_round(*args).filter("NOT is_link")
    )
    df = spark.createDataFrame(
        [(n, vector, 1) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    result_df = find_similar_vectors(df, audit_size=8, most_rounds=1)
    assert_rows(result_df.select("audited_recall").distinct(), [(0.0,)])


def test_handles_empty_input(spark):
    assert find_similar_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
