"""Arrow batch utilities for Spark tasks: size-bounded chunking and zero-copy array conversion."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.types import StructType

from docloom.llm.corpus import text_or_empty
from docloom.operators.sketches import MAX_SKETCHES

# Text is processed in chunks of this size, because the arrays derived from it are many times larger.
PIECE_BYTES = 2 * 1024 * 1024

# Vectors are shuffled in slices of this many entries to spread the summation across tasks.
SLICE_ENTRIES = 1 << 16

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about ``PIECE_BYTES``. Rows and values are never split.

    Both the JVM and Python reuse buffers of this size, whereas each larger one needs a new allocation from the OS.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, str(PIECE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges. A range's total size may exceed ``limit`` by less than its last item."""
    return pairwise(
        [*find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with at most about ``limit`` bytes of ``column``. Values are never split."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def unpack_binary(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null string or binary values as one flat ``dtype`` array, along with each value's offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    elements = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return elements, (offsets - offsets[0]) // elements.itemsize


def pack_binary(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``elements`` into one binary value. The inverse of ``unpack_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * elements.itemsize),
        pa.py_buffer(elements),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], pa.StructArray], schema: str
) -> DataFrame:
    """Add the columns that ``compute`` derives from each chunk of texts, replacing any with the same names.

    Only the text is sent to Python. The other columns stay in the JVM and can still be pruned.
    """

    @arrow_udf(schema)
    def derive_columns(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(chunk[0])
                for chunk in pieces([pa.record_batch({"text": texts})], "text")
            ]
        )

    derived_names = {name.lower() for name in StructType.fromDDL(schema).names}
    passthrough_columns = [
        col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name.lower() not in derived_names
    ]
    return docs.select(
        *passthrough_columns, inline(array(derive_columns(text_or_empty())))
    )


def compute_histogram(
    rows: DataFrame,
    column: str,
    assign_bins: Callable[[pa.Array], np.ndarray],
    n_bins: int,
) -> np.ndarray:
    """Count the bin indices that ``assign_bins`` returns for ``column``, pre-aggregating within each task."""

    def encode_counts(start: int, counts: np.ndarray) -> pa.RecordBatch:
        counts = counts.astype(np.min_scalar_type(counts.max()))
        return pa.record_batch(
            {
                "start": [start],
                "dtype": [counts.dtype.str],
                "counts": [counts.tobytes()],
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for chunk in pieces(batches, column):
            np.add.at(counts, assign_bins(chunk[column]), 1)
        for start in range(0, n_bins, SLICE_ENTRIES):
            if (slice_counts := counts[start : start + SLICE_ENTRIES]).any():
                yield encode_counts(start, slice_counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            total += np.frombuffer(row["counts"], row["dtype"]).astype(np.int64)
        yield encode_counts(row["start"], total)

    schema = "start bigint, dtype string, counts binary"
    totals = np.zeros(n_bins, np.int64)
    partial_counts = (
        rows.select(column).coalesce(MAX_SKETCHES).mapInArrow(count_partition, schema)
    )
    for start, dtype, counts in (
        partial_counts.groupBy("start").applyInArrow(merge_counts, schema).collect()
    ):
        totals[start : start + SLICE_ENTRIES] = np.frombuffer(counts, dtype)
    return totals
