"""Distributed window functions over groups of any size, up to the whole table.

A standard window sends each group to one task. Here the rows are range-partitioned into equal-sized slices
instead, so a large group spans many slices. Each segment (the rows of one group within one slice) is scanned
locally, and only one summary value per segment is propagated to the group's other segments.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from docloom.scratch import materialize

SLICE = "_slice"
_GROUP = "_group"


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per segment and then merged.

    ``summarize`` aggregates a segment, given the value and the sort key. ``over`` is applied both to the rows of a
    segment and to the summaries of a group's segments, and ``combine`` merges those two results.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: Column | str) -> Scan:
    """Return a scan for the previous row's ``columns`` as a struct, null for the first row of a group."""
    return Scan(
        struct(*columns),
        max_by,
        lambda value, window: lag(value).over(window),
        coalesce,
    )


def next_row(*columns: Column | str) -> Scan:
    """Return a scan for the next row's ``columns`` as a struct, null for the last row of a group."""
    return Scan(
        struct(*columns),
        min_by,
        lambda value, window: lead(value).over(window),
        coalesce,
    )


def sum_before(value: Column) -> Scan:
    """Return a scan for the sum over all preceding rows of the group, 0 if there are none."""
    return Scan(
        value,
        lambda value, _: F.sum(value),
        lambda value, window: F.sum(value).over(_preceding_frame(window)),
        lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
    )


def count_before() -> Scan:
    """Return a scan for the row's zero-based position in its group."""
    return sum_before(lit(1))


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum over all preceding rows of the group, null if there are none."""
    return Scan(
        value,
        lambda value, _: F.max(value),
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        greatest,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows tagged with their slice ID. Slice IDs increase with the sort order."""

    sliced: DataFrame
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
    ) -> "OrderedRows":
        """Range-partition ``df`` into slices. The ``order_by`` columns must uniquely identify rows within a group.

        The slices are materialized because their boundaries are sampled and must not change between reads.
        """
        sliced = df.repartitionByRange(*keys, *order_by).withColumns(
            {SLICE: spark_partition_id(), _GROUP: struct(*keys) if keys else lit(0)}
        )
        return cls(materialize(sliced, "slices"), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE, _GROUP)

    def with_columns(self, **columns: Column) -> "OrderedRows":
        return replace(self, sliced=self.sliced.withColumns(columns))

    def scan(self, **scans: Scan) -> "OrderedRows":
        """Add one column per scan."""
        segment_window = Window.partitionBy(SLICE, _GROUP).orderBy(*self.order)
        results = {
            name: scan.combine(
                scan.over(scan.value, segment_window), col("_carried")[name]
            )
            for name, scan in scans.items()
        }
        joined = self.sliced.join(
            broadcast(self._carried(scans)), [SLICE, _GROUP], "left"
        )
        return replace(self, sliced=joined.withColumns(results).drop("_carried"))

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the values carried into each segment from the other segments of its group.

        Only the first and last groups of a slice can span other slices, so the result has at most two rows per
        slice, regardless of data size.
        """
        sort_key = struct(*self.order)
        summary = struct(
            *(
                scan.summarize(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        segments = self.sliced.groupBy(SLICE, _GROUP).agg(summary.alias("_summary"))
        segment = struct(_GROUP, "_summary")
        first = min_by(segment, _GROUP)
        last = max_by(segment, _GROUP)
        boundaries = when(F.min(_GROUP) == F.max(_GROUP), array(first)).otherwise(
            array(first, last)
        )
        boundary_segments = (
            segments.groupBy(SLICE)
            .agg(boundaries.alias("ends"))
            .select(SLICE, inline("ends"))
        )
        group_window = Window.partitionBy(_GROUP).orderBy(SLICE)
        carry_cols = (
            scan.over(col("_summary")[name], group_window).alias(name)
            for name, scan in scans.items()
        )
        return boundary_segments.select(
            SLICE, _GROUP, struct(*carry_cols).alias("_carried")
        )
