import json
import random
from bisect import bisect_right
from datetime import timedelta
from itertools import batched

import pytest

from docloom.operators.paging import find_skipped_by_time_cursor
from docloom.plans import documents
from tests.naive.bulk import FIELDS
from tests.support import assert_rows, day, collect_rows, settings_changed


def get_documents_in_change_order(data) -> list[dict]:
    return sorted(
        data.rows("dated_documents"),
        key=lambda film: (film["last_update_at"], film["id"]),
    )


def skipped(changes: list[tuple], page_size: int) -> list[tuple]:
    """Return the rows skipped when paginating sorted ``(time, id)`` pairs with a timestamp-only cursor."""
    times, skipped_rows, start, page_no = [time for time, _ in changes], [], 0, 0
    while start + page_size <= len(changes):
        end, page_no = start + page_size, page_no + 1
        start = bisect_right(times, times[end - 1])
        skipped_rows += [(key, time, page_no) for time, key in changes[end:start]]
    return skipped_rows


def test_packed_pages(spark, data):
    pages = sorted(
        collect_rows(documents.packed_pages(spark, data.dir)),
        key=lambda page: page["page_no"],
    )
    for page_no, (page, films) in enumerate(
        zip(pages, batched(get_documents_in_change_order(data), 100), strict=True), 1
    ):
        payload = json.loads(page.pop("payload"))
        ids = [film["id"] for film in films]
        assert_rows(
            [page], [(page_no, len(films), ids, films[-1]["last_update_at"], ids[-1])]
        )
        assert all(list(document) == FIELDS for document in payload)
        for document in payload:
            document["imdb_rating"] = document["imdb_rating"] and float(
                document["imdb_rating"]
            )
        assert_rows([payload], [[[film[field] for field in FIELDS] for film in films]])


def test_timestamp_cursor_gaps(spark, data):
    changes = [
        (film["last_update_at"], film["id"])
        for film in get_documents_in_change_order(data)
    ]
    assert_rows(documents.timestamp_cursor_gaps(spark, data.dir), skipped(changes, 100))


@pytest.mark.parametrize(
    ("page_size", "n_times"), [(1, 40), (3, 1), (4, 150), (7, 9), (60, 30), (5, 10**9)]
)
def test_gaps_are_exact_when_pages_and_ties_span_partitions(
    spark, as_if_huge, page_size, n_times
):
    rng = random.Random(page_size)
    changes = sorted(
        (day(1) + timedelta(microseconds=rng.randrange(n_times)), f"f{n}")
        for n in range(400)
    )
    changes_df = spark.createDataFrame(changes, "last_update_at timestamp, id string")
    small_batch_conf = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings_changed(spark, small_batch_conf):
        assert_rows(
            find_skipped_by_time_cursor(changes_df, page_size),
            skipped(changes, page_size),
        )
