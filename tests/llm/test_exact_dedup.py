import re
from collections import defaultdict

from docloom.llm import queries
from docloom.llm.definitions import EXACT_DUPLICATES_SQL
from docloom.llm.exact_dedup import (
    DIGIT_BOUNDS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_document_rows,
    data_dir,
    documents,
    run_duckdb_query,
)
from tests.support import assert_rows


def group_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    return list(groups.values())


def test_query_matches_reference_sql(spark):
    assert_rows(
        queries.exact_duplicates(spark, data_dir()),
        run_duckdb_query(EXACT_DUPLICATES_SQL, data_dir()),
    )


def test_groups_are_exact_at_digit_bounds_and_with_hot_key(spark, as_if_huge):
    boundary_texts = [
        "x" * (bound + offset) + suffix
        for bound in DIGIT_BOUNDS[1:4]
        for offset in (-1, 0)
        for suffix in ("", "é", "è")
    ]
    texts = [
        *boundary_texts,
        *(f" {text}\n" for text in boundary_texts[::2]),
        LONG_TEXT.replace(" ", "\t"),
        *["hot " * 99] * 700,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = find_exact_duplicates(documents(spark, rows)).select(
        "doc_id", "keep_id", "group_size", "kept", "key"
    )
    members = [
        (group, rank, row)
        for group in group_duplicates(rows)
        for rank, row in enumerate(group)
    ]
    assert_rows(
        actual,
        [
            (row[0], group[0][0], len(group), rank == 0, "mine")
            for group, rank, row in members
        ],
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = EDGE_CASE_ROWS[:-2]
    assert_rows(
        drop_exact_duplicates(documents(spark, rows)),
        to_document_rows([group[0] for group in group_duplicates(rows)]),
    )
