"""Incremental jobs and searches scan only a fraction of the stored rows. Row counts come from Spark's event log."""

import re
from collections.abc import Callable
from datetime import UTC, datetime

import pytest

from docloom.jobs.search_index import SearchIndex
from docloom.jobs.searcher import Searcher
from docloom.model import to_ddl
from docloom.plans import documents, source
from docloom.plans.streams import JOBS, open_job
from docloom.sinks.releases import Releases
from docloom.sources.catalog import read_catalog
from docloom.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows, write_rows

LATER = datetime(2024, 3, 1, tzinfo=UTC)


@pytest.fixture
def rows_read(spark, tmp_path_factory) -> Callable[[Callable[[], object]], int]:
    def count_rows_read(action: Callable[[], object]) -> int:
        jvm = spark._jvm
        sc = spark.sparkContext._jsc.sc()
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return sum(
            map(int, re.findall(r'"Records Read":(\d+)', (log_dir / "log").read_text()))
        )

    return count_rows_read


def test_page_from_clustered_snapshot_avoids_full_scan(
    spark, datasets, rows_read, tmp_path
):
    data, page = datasets("sf0.1"), []
    n_stored = sum(
        row.n_rows
        for row in source.source_extract(spark, data.dir, str(tmp_path)).collect()
    )
    snapshot = Releases(spark, str(tmp_path)).current()
    assert (
        0
        < rows_read(
            lambda: page.extend(documents.next_changed_page(spark, snapshot).collect())
        )
        < n_stored
    )
    assert_rows(page, data.rows("next_changed_page"))


@pytest.mark.parametrize("name", ["sync", "index-refresh", "genre-counts"])
def test_single_row_batch_prunes_reads_and_only_appends(
    spark, datasets, rows_read, tmp_path, name
):
    data = datasets("sf0.1")
    input_dir = tmp_path / "inbox"
    job = open_job(JOBS[name], spark, data.dir, str(tmp_path / "job"))
    rows = data.rows(job.source)
    write_rows(
        input_dir / "all.parquet", job.source, [tuple(row.values()) for row in rows]
    )
    job.drain(str(input_dir))
    before = [(table.batches(), table.read().count()) for table in job.tables]

    if name == "sync":
        row = next(row for row in rows if row["entity"] == "film_work") | {
            "edit_id": 10**12,
            "updated_at": LATER,
        }
        n_stored = sum(
            table.count() for table in read_catalog(spark, data.dir).tables().values()
        )
    else:
        row, n_stored = rows[0] | {"entry_id": 10**12}, len({row["id"] for row in rows})
    write_rows(input_dir / "one.parquet", job.source, [tuple(row.values())])
    assert (
        0
        < rows_read(lambda: job.drain(str(input_dir)))
        < n_stored / (10 if name == "sync" else 2)
    )
    for table, (batches, n_rows) in zip(job.tables, before):
        assert table.batches()[:-1] == batches and table.read().count() < n_rows + 200


@pytest.fixture(scope="module")
def index(spark, datasets, tmp_path_factory) -> SearchIndex:
    data_dir = datasets("sf0.01").dir
    index_dir = str(tmp_path_factory.mktemp("index"))
    return SearchIndex.build(
        read_catalog(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
        index_dir,
    )


@pytest.mark.parametrize(
    ("kind", "share"), [("ranked", 0.05), ("match", 0.05), ("fuzzy", 0.3)]
)
def test_search_reads_at_most_matching_postings_and_term_dictionary(
    spark, index, rows_read, kind, share
):
    term = (
        index.postings()
        .filter("field = 'title' AND length(term) > 7")
        .orderBy("term")
        .first()
        .term
    )
    search_df = spark.createDataFrame(
        [(1, kind, "title", term, None, None, None)], to_ddl(SCHEMAS["saved_searches"])
    )
    assert (
        0
        < rows_read(lambda: getattr(Searcher(index), kind)(search_df).collect())
        < share * index.postings().count()
    )
