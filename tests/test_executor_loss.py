"""Check that results are unchanged when shuffle output is lost mid-query, as happens on executor loss."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from docloom.plans import credits, documents, load_log, search, streams, sync
from tests.support import assert_rows, collect_rows, settings_changed


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister the first map output of each new shuffle once, and yield the set of affected shuffle IDs."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    block_manager_id = context.env().blockManager().blockManagerId()
    baseline_id = context.newShuffleId()
    affected_ids = set()
    stop_event = threading.Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.1):
            shuffle_ids = {
                int(shuffle_id)
                for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
            }
            for shuffle_id in (
                shuffle_id
                for shuffle_id in shuffle_ids - affected_ids
                if shuffle_id > baseline_id
            ):
                # A shuffle can be cleaned up at any moment.
                with suppress(Py4JJavaError):
                    if tracker.findMissingPartitions(shuffle_id).get().isEmpty():
                        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                        affected_ids.add(shuffle_id)

    fault_injector = threading.Thread(target=drop_map_outputs)
    fault_injector.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "query",
    [
        sync.backfill_movies,
        documents.packed_pages,
        load_log.document_history,
        credits.credit_components,
        search.ranked_search,
        streams.stream_touched_films,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, datasets, as_if_huge, query
):
    data = datasets("awkward-1")
    expected = collect_rows(query(spark, data.dir))
    with settings_changed(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ), losing_shuffle_output(spark) as affected_ids:
        assert_rows(query(spark, data.dir), expected)
    assert affected_ids
