"""Check the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from docloom.plans import documents, load_log, search, source


@pytest.fixture
def plans_of(spark, datasets, monkeypatch):
    """Return a function that captures the plan of each intermediate write in a query, then the plan of its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(df: DataFrame) -> None:
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        capture_plan(writer._df)
        original_write(writer, path)

    def run(query) -> list[str]:
        capture_plan(query(spark, datasets("awkward-1").dir))
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return run


def shuffled_columns(plan: str) -> str:
    return " ".join(
        re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
        )
    )


def test_film_documents_shuffles_once_per_non_broadcast_table(plans_of):
    (plan,) = plans_of(documents.film_documents)
    assert plan.count("Arguments: hashpartitioning") == 3
    assert plan.count("partial_collect_set") == 2


def test_cursor_filter_is_pushed_down_to_every_timestamped_table(plans_of):
    changed_key_plans = "".join(plans_of(documents.next_changed_page)[:-1])
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThan\(updated_at", changed_key_plans))
        == 3
    )
    assert (
        "TakeOrderedAndProject" in changed_key_plans
        and "description" not in changed_key_plans
    )


def test_changed_keys_are_pushed_down_to_root_link_and_member_scans(plans_of):
    plans = "".join(plans_of(documents.next_changed_page))
    scans = re.findall(r"/(\w+)\.parquet\]\nPushedFilters: .*In\((\w+),", plans)
    entity_tables = ("film_work", "genre", "person")
    link_tables = ("genre_film_work", "person_film_work")
    assert set(scans) >= {(table, "id") for table in entity_tables} | {
        (table, "film_work_id") for table in link_tables
    }


def test_match_search_does_not_shuffle_descriptions(plans_of):
    assert not any(
        "description#" in shuffled_columns(plan)
        for plan in plans_of(search.match_search)
    )


def test_ranked_search_applies_partial_limit_before_shuffle(plans_of):
    assert re.search(r"row_number\(\), 10, Partial", plans_of(search.ranked_search)[-1])


@pytest.mark.parametrize(
    "query",
    [documents.film_documents, documents.person_documents, source.merge_source_edits],
)
def test_no_broadcast_above_threshold(plans_of, as_if_huge, query):
    assert not any("Broadcast" in plan for plan in plans_of(query))


@pytest.mark.parametrize(
    "query",
    [
        documents.packed_pages,
        documents.cursor_backlog,
        load_log.document_history,
        source.missed_edits,
        search.fuzzy_search,
        search.browse_by_rating,
    ],
)
def test_sort_and_range_queries_avoid_single_partition_cross_joins_and_python_udfs(
    plans_of, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython",
        "".join(plans_of(query)),
    )
