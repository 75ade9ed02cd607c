"""Sessionize edits into bursts without sorting all edits for one key in a single task.

A span is ``(entity, id, started_at, ended_at, n_edits, last_edit_id)``. Edits are merged into spans in three
stages, each with a bounded group size: within a ``SESSION_GAP`` time bucket, within an hour, and across hours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from docloom.functions.times import HOUR, SECOND, floor_time, micros_between
from docloom.model import POLL_SECONDS

# Maximum gap in microseconds between consecutive edits in a session. It divides an hour evenly.
SESSION_GAP = POLL_SECONDS * SECOND

KEY_COLUMNS = ("entity", "id")
SPAN_TYPES = {
    "entity": "string",
    "id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "n_edits": "bigint",
    "last_edit_id": "bigint",
}


def _aggregate_spans(spans: DataFrame, *group_columns: Column | str) -> DataFrame:
    aggregated = spans.groupBy(*KEY_COLUMNS, *group_columns).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_edits").alias("n_edits"),
        F.max("last_edit_id").alias("last_edit_id"),
    )
    return aggregated.select(*SPAN_TYPES)


def _merge_adjacent_spans(spans: DataFrame, *partition_columns: str) -> DataFrame:
    """Merge spans that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy(*KEY_COLUMNS, *partition_columns).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_gap", micros_between(max_previous_end, "started_at") > SESSION_GAP
    )
    return _aggregate_spans(
        flagged.withColumn("burst", count_if("after_gap").over(window)),
        *partition_columns,
        "burst",
    )


def merge_within_hours(spans: DataFrame) -> DataFrame:
    """Merge adjacent spans within each clock hour. Input spans must not cross an hour boundary."""
    return _merge_adjacent_spans(
        spans.withColumn("hour", floor_time("started_at", HOUR)), "hour"
    )


def build_hourly_spans(edits: DataFrame) -> DataFrame:
    """Sessionize already deduplicated edits, splitting sessions at hour boundaries."""
    edit_spans = edits.select(
        *KEY_COLUMNS,
        col("committed_at").alias("started_at"),
        col("committed_at").alias("ended_at"),
        lit(1).alias("n_edits"),
        col("edit_id").alias("last_edit_id"),
    )
    return merge_within_hours(
        _aggregate_spans(edit_spans, floor_time("started_at", SESSION_GAP))
    )


def merge_across_hours(spans: DataFrame) -> DataFrame:
    """Combine merged hourly spans into full sessions. Only boundary spans, at most two per key and hour, can merge."""
    hour = floor_time("started_at", HOUR)
    is_near_boundary = (micros_between(hour, "started_at") <= SESSION_GAP) | (
        micros_between(hour, "ended_at") >= HOUR - SESSION_GAP
    )
    return spans.filter(~is_near_boundary).unionByName(
        _merge_adjacent_spans(spans.filter(is_near_boundary))
    )
