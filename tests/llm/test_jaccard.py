import random
from fractions import Fraction

import numpy as np
import pytest

from docloom.llm import jaccard, queries
from docloom.llm.batches import lengths_to_offsets
from docloom.llm.definitions import SIMILAR_TEXTS_SQL
from docloom.llm.jaccard import drop_similar_texts, find_similar_texts
from docloom.llm.rtree import RTree, build_count_vectors, find_spanning_edges
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_document_rows,
    data_dir,
    documents,
    apply_random_edits,
    min_component_ids,
    generate_text,
    run_duckdb_query,
    split_words,
)
from tests.support import assert_rows


def build_adjacency_matrix(sets: list[set], threshold: Fraction) -> np.ndarray:
    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    return np.array([[is_similar(a, b) for b in sets] for a in sets])


def get_shingles(text: str | None, n: int) -> set:
    words = split_words(text)
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    } - {()}


def generate_random_sets(seed: int) -> tuple[list[set], np.ndarray, np.ndarray]:
    rng = random.Random(seed)
    bases = [
        [rng.getrandbits(64) for _ in range(rng.choice([5, 40, 300]))]
        for _ in range(30)
    ]
    sets = [
        set(rng.sample(base, round(len(base) * rng.uniform(0.8, 1))))
        for base in bases * 8
    ]
    return (
        sets,
        np.array([token for token_set in sets for token in token_set], np.uint64),
        lengths_to_offsets(list(map(len, sets))),
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_rtree_finds_all_similar_pairs_with_few_false_positives(threshold):
    sets, tokens, offsets = generate_random_sets(1)
    ids = np.arange(len(sets))
    is_candidate = np.zeros((len(sets), len(sets)), bool)
    for query_id, candidate_ids in RTree(
        build_count_vectors(tokens, offsets), ids
    ).search(ids, threshold):
        is_candidate[query_id, candidate_ids] = True
    assert (
        is_candidate[build_adjacency_matrix(sets, threshold)].all()
        and is_candidate.mean() < 0.25
    )


def test_spanning_edges_form_spanning_forest_of_similarity_graph():
    sets, tokens, offsets = generate_random_sets(2)
    ids = list(range(len(sets)))
    adjacency = build_adjacency_matrix(sets, Fraction(4, 5))
    spanning = np.zeros((240, 240), bool)
    for a, b in find_spanning_edges(
        tokens, offsets, np.ones(len(sets), bool), np.array(ids), Fraction(4, 5)
    ):
        spanning[a, b] = True
    assert adjacency[spanning].all() and min_component_ids(
        ids, spanning
    ) == min_component_ids(ids, adjacency)
    assert spanning.sum() == len(sets) - len(set(min_component_ids(ids, adjacency)))


def test_query_matches_reference_sql(spark):
    assert_rows(
        queries.similar_texts(spark, data_dir()),
        run_duckdb_query(SIMILAR_TEXTS_SQL, data_dir()),
    )


def test_components_match_brute_force_when_large_cells_are_split(
    spark, as_if_huge, monkeypatch
):
    """Near-duplicates of the base text match it, while distant variants match only their own near-duplicate."""
    monkeypatch.setattr(jaccard, "COMMON_EXCESS", 40)
    base = generate_text(1, 100)
    shared_prefix = generate_text(2, 60)
    numbered_words = [f"w{n}" for n in range(12)]
    distant_variants = [apply_random_edits(base, seed, 2) for seed in range(100, 160)]
    texts = [
        *(apply_random_edits(base, seed, 1) for seed in range(60)),
        *[base] * 60,
        *distant_variants,
        *(text + " twin" for text in distant_variants[:30]),
        *(
            " ".join(base.split()[: 100 - n] if n % 2 else base.split()[n:])
            for n in range(1, 40, 3)
        ),
        *(f"{shared_prefix} {generate_text(seed, 30)}" for seed in range(10, 30)),
        " ".join(numbered_words),
        " ".join(numbered_words[:-1]),
        " ".join(numbered_words[2:]),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    ids = [row[0] for row in rows]
    sets = [get_shingles(row[1], 3) for row in rows]
    actual = find_similar_texts(
        documents(spark, rows), shingle_words=3, threshold=0.9, block_shingles=1500
    )
    expected = zip(
        ids,
        map(len, sets),
        min_component_ids(ids, build_adjacency_matrix(sets, Fraction(9, 10))),
    )
    assert_rows(actual.select("doc_id", "n_shingles", "component_id"), expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    expected_rows = [
        (1, generate_text(1, 200)),
        (5, generate_text(2, 200)),
        (6, None),
        (7, ""),
        (None, "no id"),
        (8, "twice"),
    ]
    duplicate_rows = [
        (2, apply_random_edits(generate_text(1, 200), 1, 3)),
        (None, generate_text(2, 200).replace("the", "THE")),
        (8, "twice"),
    ]
    assert_rows(
        drop_similar_texts(documents(spark, expected_rows + duplicate_rows)),
        to_document_rows(expected_rows),
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_texts(documents(spark, []), threshold=0)
