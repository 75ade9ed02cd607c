"""Atomically replaced outputs: each run writes a new directory, and readers switch to it once it is complete."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docloom.files import Journal, UniqueDirectory
from docloom.scratch import write_table


class Releases:
    """Versioned releases of an output under ``path``. Older releases are retained for active readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._journal = Journal(spark, f"{self._path}/_releases")

    def current(self) -> str | None:
        """Return the current release directory, or None if nothing has been released."""
        record = self._journal.newest()
        return None if record is None else f"{self._path}/{record['folder']}"

    def require_current(self) -> str:
        release_dir = self.current()
        if release_dir is None:
            raise FileNotFoundError(f"nothing has been released under {self._path}")
        return release_dir

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a directory to write to. It becomes the current release if the block exits without an error."""
        release_dir = UniqueDirectory(self._spark, self._path, "release-")
        try:
            yield release_dir.path
        except Exception:
            release_dir.remove()
            raise
        self._journal.append({"folder": release_dir.name})


def publish(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new release of a Parquet table, and return a DataFrame that reads from it."""
    with Releases(df.sparkSession, path).new() as release_dir:
        return write_table(df, release_dir, *partition_by)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(Releases(spark, path).require_current())
