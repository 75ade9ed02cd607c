"""Paginate changes in timestamp order and compute the backlog after given cursors."""

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count,
    element_at,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
)

from docloom.functions.json_values import to_json_with_nulls
from docloom.operators.joins import lookup_join
from docloom.operators.nesting import CHANGE_TIME
from docloom.operators.ordered import (
    SLICE,
    OrderedRows,
    count_before,
    max_before,
    sum_before,
)
from docloom.operators.ranking import top_k_per_group
from docloom.operators.sizing import get_shuffle_partitions
from docloom.scratch import materialize

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_pages(
    documents: DataFrame, change_times: DataFrame, page_size: int
) -> DataFrame:
    """Return one row per page of ``page_size`` documents, with its ids, cursor and JSON array payload.

    ``change_times`` holds the ``id`` and ``last_update_at`` of the documents to paginate. Only these two columns
    are globally sorted; the documents are shuffled once, to their page.
    """
    positions = (
        OrderedRows.of(change_times, [CHANGE_TIME, "id"])
        .scan(position=count_before())
        .rows
    )
    body = to_json_with_nulls(struct(*documents.drop(CHANGE_TIME).columns))
    pages = (
        documents.select("id", body.alias("body"))
        .join(positions, "id")
        .groupBy(
            (call_function("div", "position", lit(page_size)) + 1).alias("page_no")
        )
        .agg(
            sort_array(collect_list(struct("position", "id", "body"))).alias("page"),
            F.max(CHANGE_TIME).alias("cursor_at"),
        )
    )
    return pages.select(
        "page_no",
        size("page").alias("n_docs"),
        col("page.id").alias("ids"),
        "cursor_at",
        element_at("page.id", -1).alias("cursor_id"),
        concat(lit("["), array_join("page.body", ","), lit("]")).alias("payload"),
    )


def compute_backlog(cursors: DataFrame, change_times: DataFrame, key: str) -> DataFrame:
    """Add ``n_due`` and ``newest_due`` to ``cursors``, which must have a unique ``key`` and a ``cursor`` timestamp.

    Cursors and change timestamps are sorted together, newest first, so a cursor's backlog is the changes that
    precede it. This takes a single sort, regardless of the number of cursors.
    """
    changes = change_times.groupBy((-unix_micros(CHANGE_TIME)).alias("age")).agg(
        count("*").alias("n_changed"),
        F.max(CHANGE_TIME).alias("changed_at"),
        lit(True).alias("is_change"),
    )
    cursor_rows = cursors.withColumns(
        {"age": -unix_micros("cursor"), "is_change": lit(False)}
    )
    timeline = OrderedRows.of(
        cursor_rows.unionByName(changes, allowMissingColumns=True),
        ["age", "is_change", key],
    )
    scanned = timeline.scan(
        n_due=sum_before(col("n_changed")), newest_due=max_before(col("changed_at"))
    )
    return scanned.rows.filter(~col("is_change")).select(
        *cursors.columns, "n_due", "newest_due"
    )


def _iter_page_ends(
    totals: np.ndarray, capacities: np.ndarray, page_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Simulate pagination over running ``totals`` of films by timestamp, once per initial remaining page capacity.

    For each page, yields the running total at which it is full in each simulation, and the index of the timestamp
    that fills it. An out-of-range index means that simulation has exhausted the input, as all have in the last step.
    """
    end_offsets = capacities
    while True:
        end_indices = np.searchsorted(totals, end_offsets)
        yield end_offsets, end_indices
        if (end_indices == len(totals)).all():
            return
        end_offsets = np.where(
            end_indices < len(totals),
            totals.take(end_indices, mode="clip") + page_size,
            end_offsets,
        )


def _summarize_slice(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's completed page count and remaining capacity for each initial capacity, 1 to ``page_size``."""
    capacities = np.arange(1, page_size + 1)
    n_pages = np.zeros(page_size, np.int64)
    batch = None
    for batch in batches:
        totals = np.cumsum(batch["count"])
        for end_offsets, end_indices in _iter_page_ends(totals, capacities, page_size):
            n_pages += end_indices < len(totals)
        capacities = end_offsets - totals[-1]
    if batch is not None:
        yield pa.record_batch(
            {SLICE: batch[SLICE][:1], "n_pages": [n_pages], "room_left": [capacities]}
        )


def _find_split_timestamps(
    batches: Iterator[pa.RecordBatch], start_states: dict, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the timestamps whose films are split by a page boundary, with the page number and how many films fit."""
    for slice_id, slice_batches in groupby(
        batches, lambda batch: batch[SLICE][0].as_py()
    ):
        capacity, n_pages = start_states[slice_id]
        for batch in slice_batches:
            totals = np.cumsum(batch["count"])
            end_offsets, end_indices = map(
                np.concatenate,
                zip(*_iter_page_ends(totals, np.array([capacity]), page_size)),
            )
            page_ends = batch.take(end_indices[:-1])
            n_skipped = totals[end_indices[:-1]] - end_offsets[:-1]
            page_no = n_pages + np.arange(1, len(end_indices))
            columns = {
                "micros": page_ends["micros"],
                "n_taken": page_ends["count"].to_numpy() - n_skipped,
                "page_no": page_no,
            }
            yield pa.record_batch(columns).filter(n_skipped > 0)
            capacity = end_offsets[-1] - totals[-1]
            n_pages = n_pages + len(page_ends)


def find_skipped_by_time_cursor(change_times: DataFrame, page_size: int) -> DataFrame:
    """Return the ``(id, last_update_at, page_no)`` rows skipped by a timestamp cursor with no id tiebreaker.

    Each page boundary depends on all previous pages, but the only state passed from one slice to the next is the
    current page's remaining capacity. So each slice is summarized for every possible initial capacity, the
    summaries (one row per slice) are chained on the driver, and each slice then lists the timestamps split by a
    page boundary. Slices hold counts per timestamp rather than individual films, and are streamed in batches.
    """
    films = materialize(
        change_times.select(
            "id", CHANGE_TIME, unix_micros(CHANGE_TIME).alias("micros")
        ),
        "change-times",
    )
    sliced = OrderedRows.of(films.groupBy("micros").count(), ["micros"]).sliced.select(
        SLICE, "micros", "count"
    )
    sorted_counts = sliced.repartitionById(
        get_shuffle_partitions(change_times.sparkSession), SLICE
    ).sortWithinPartitions("micros")
    summaries = sorted_counts.mapInArrow(
        lambda batches: _summarize_slice(batches, page_size),
        f"{SLICE} int, n_pages array<bigint>, room_left array<bigint>",
    )

    start_states, capacity, n_pages = {}, page_size, 0
    for summary in sorted(summaries.collect()):
        start_states[summary[SLICE]] = (capacity, n_pages)
        capacity, n_pages = (
            summary.room_left[capacity - 1],
            n_pages + summary.n_pages[capacity - 1],
        )

    split_timestamps = sorted_counts.mapInArrow(
        lambda batches: _find_split_timestamps(batches, start_states, page_size),
        "micros bigint, n_taken bigint, page_no bigint",
    )
    tied_films = lookup_join(
        films, materialize(split_timestamps, "cut-times"), "micros"
    )
    included = top_k_per_group(tied_films, ["micros"], ["id"], page_size).filter(
        col("place") <= col("n_taken")
    )
    return tied_films.join(included.select("id"), "id", "left_anti").select(
        "id", CHANGE_TIME, "page_no"
    )
