"""Sorted shard files, written directly by Spark tasks and published atomically through a manifest.

Sharding depends only on the data, not on the cluster or the input partitioning. Task and job retries are therefore
idempotent: they write the same bytes under the same names. Tasks access the files through Arrow's file systems:
a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from docloom.files import UniqueDirectory, SharedPath

T = TypeVar("T")

MANIFEST = "manifest"

# Columns common to all manifests.
FILE_ENTRY_SCHEMA = "name string, file_bytes bigint, sha256 string"

# With this many sampled keys per shard, shard sizes vary by about an eighth.
KEYS_PER_SHARD = 64


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning on a numeric key into shards of roughly equal byte size. Null keys go to the first shard."""

    key: str
    bounds: list[float]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, row_size: Column, n_shards: int | None = None
    ) -> "KeyRanges":
        """Compute range boundaries from a hash-based sample of the keys, weighted by ``row_size``.

        ``n_shards`` defaults to the square root of the total size in MB: 32 for 1 GB, and 10,000 for 100 TB.
        """
        total_size = df.agg(F.sum(row_size)).first()[0] or 1
        n_shards = n_shards or math.ceil(math.sqrt(total_size / 1e6))
        sample_interval = math.ceil(total_size / (n_shards * KEYS_PER_SHARD))
        return cls.from_sample(
            df.filter(pmod(xxhash64(key), lit(sample_interval)) < row_size),
            key,
            n_shards,
        )

    @classmethod
    def from_sample(cls, sample: DataFrame, key: str, n_shards: int) -> "KeyRanges":
        """Compute quantile boundaries from a ``sample`` with about ``KEYS_PER_SHARD`` distinct keys per shard."""
        sampled_keys = sample.select(col(key).cast("double"))
        keys = (
            sorted(value for (value,) in sampled_keys.dropna().distinct().collect())
            if n_shards > 1
            else []
        )
        return cls(
            key,
            sorted(
                {
                    keys[len(keys) * shard // n_shards]
                    for shard in range(1, n_shards)
                    if keys
                }
            ),
        )

    def sort(self, df: DataFrame, *tiebreakers: Column | str) -> DataFrame:
        """Add a ``shard`` column, repartition to one shard per partition, and sort each by key and ``tiebreakers``."""
        if self.bounds:
            keyed_df = df.withColumn(
                "_place", coalesce(col(self.key).cast("double"), lit(-math.inf))
            )
            bucketizer = Bucketizer(
                splits=[-math.inf, *self.bounds, math.inf],
                inputCol="_place",
                outputCol="shard",
            )
            df = (
                bucketizer.transform(keyed_df)
                .drop("_place")
                .withColumn("shard", col("shard").cast("int"))
            )
        else:
            df = df.withColumn("shard", lit(0))
        return df.repartitionById(len(self.bounds) + 1, "shard").sortWithinPartitions(
            self.key, *tiebreakers
        )


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[tuple[int, Iterator[T]]]:
    """Group consecutive items into numbered chunks of at most ``max_size``. An oversized item gets its own chunk."""
    chunk_index, chunk_size = 0, 0

    def assign_chunk(item: T) -> int:
        nonlocal chunk_index, chunk_size
        if chunk_size and chunk_size + size_fn(item) > max_size:
            chunk_index, chunk_size = chunk_index + 1, 0
        chunk_size += size_fn(item)
        return chunk_index

    return groupby(items, assign_chunk)


class ShardFile:
    """An output file that is written to a temporary path and renamed on success."""

    def __init__(self, folder_uri: str, shard: int, number: int, suffix: str):
        self._files, folder = fs.FileSystem.from_uri(folder_uri)
        self.name = f"shard-{shard:06d}-{number:06d}{suffix}"
        self._path, self._draft = (
            f"{folder}/{self.name}",
            f"{folder}/.{self.name}.{uuid.uuid4().hex}",
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def __enter__(self) -> "ShardFile":
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type is None:
            self._files.move(self._draft, self._path)
        else:
            self._files.delete_file(self._draft)

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def entry(self, **counts: int) -> pa.RecordBatch:
        """Return the manifest entry for this file."""
        row = {
            "name": self.name,
            "file_bytes": self.size,
            "sha256": self._digest.hexdigest(),
            **counts,
        }
        return pa.RecordBatch.from_pylist([row])


def open_verified_file(folder_uri: str, entry: dict) -> pa.NativeFile:
    """Open a committed file and verify its SHA-256 checksum against its manifest entry."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    file = filesystem.open_input_file(f"{folder}/{entry['name']}")
    digest = hashlib.sha256()
    while data := file.read(1 << 20):
        digest.update(data)
    if digest.hexdigest() != entry["sha256"]:
        file.close()
        raise ValueError(f"{entry['name']} does not match its manifest")
    file.seek(0)
    return file


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its URI. Files left by a failed run are allowed, but a committed manifest raises."""
    if SharedPath(spark, f"{folder}/{MANIFEST}").exists():
        raise FileExistsError(f"{folder} already holds a finished set of files")
    SharedPath(spark, folder).make_folder()
    return SharedPath(spark, folder).uri()


def commit(entries: DataFrame, folder: str) -> DataFrame:
    """Publish the files by staging the manifest and renaming it into place. Return the stored manifest."""
    staging_dir = UniqueDirectory(entries.sparkSession, folder, ".draft-")
    try:
        entries.write.parquet(f"{staging_dir.path}/{MANIFEST}")
        staging_dir.hand_over(MANIFEST, folder)
    finally:
        staging_dir.remove()
    return entries.sparkSession.read.schema(entries.schema).parquet(
        f"{folder}/{MANIFEST}"
    )


def read_committed_files(
    spark: SparkSession,
    folder: str,
    read_fn: Callable[[pa.NativeFile, dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read each file in the manifest with ``read_fn(file, entry)``, one task per file. Unlisted files are ignored."""
    uri = SharedPath(spark, folder).uri()
    entries = spark.read.parquet(f"{folder}/{MANIFEST}")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_verified_file(uri, entry) as file:
                yield from read_fn(file, entry)

    return entries.repartitionByRange(max(entries.count(), 1), "name").mapInArrow(
        read_files, schema
    )
