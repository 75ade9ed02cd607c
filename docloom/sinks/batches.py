"""Parquet tables that are appended to in batches, each committed atomically and exactly once.

A batch is a plain directory of files. A commit record lists the directories that readers should use.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from docloom.files import Journal, UniqueDirectory, SharedPath
from docloom.model import to_ddl
from docloom.operators.joins import lookup_join, anti_join_keys
from docloom.operators.sizing import (
    fits_broadcast,
    hash_join_if_small,
    with_reliable_size,
)
from docloom.scratch import materialize
from docloom.sinks.index_tables import COMPRESSION, LOOKUP_OPTIONS, cluster_by_keys
from docloom.sources.tables import SchemaError

BATCH_NO = "batch_no"

# Long-running jobs compact all batches but the first once the batch count exceeds this threshold.
MOST_BATCHES = 50


@dataclass(frozen=True)
class Batch:
    number: int
    folder: str
    token: str | None = None


@dataclass(frozen=True)
class StagedBatch:
    """A batch that is written but not yet visible to readers. ``rows`` reads the staged files."""

    rows: DataFrame
    batch: Batch
    earlier: list[Batch]
    folder: UniqueDirectory


def get_latest_batch_rows(
    log_rows: DataFrame, keys: Sequence[str], later: DataFrame | None = None
) -> DataFrame:
    """For each key, return the rows from the latest batch that contains it.

    ``later`` is optionally the log without its first batch. The first batch usually holds nearly all rows, and is
    then only scanned and filtered instead of shuffled.
    """
    latest = (
        (log_rows if later is None else later)
        .groupBy(*keys)
        .agg(F.max(BATCH_NO).alias("_newest"))
    )
    latest = with_reliable_size(latest, "newest-batches")
    is_stale = col("_newest") != col(BATCH_NO)
    if fits_broadcast(latest):
        return (
            lookup_join(log_rows, latest, keys, "left")
            .filter(isnull("_newest") | ~is_stale)
            .select(*log_rows.columns)
        )
    versions = log_rows.select(*keys, BATCH_NO).distinct()
    stale_versions = (
        versions.join(hash_join_if_small(latest), list(keys))
        .filter(is_stale)
        .drop("_newest")
    )
    return anti_join_keys(log_rows, materialize(stale_versions, "replaced-versions"))


def _commits(spark: SparkSession, path: str) -> Journal:
    return Journal(spark, f"{path.rstrip('/')}/_commits")


def read_column_types(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Return the column names and types of the table at ``path``, or None if it does not exist."""
    latest_commit = _commits(spark, path).newest()
    return None if latest_commit is None else latest_commit["schema"]


class BatchTable:
    """A table of batches stored under ``path``. Supports a single writer.

    ``merge`` reduces rows from multiple batches to a smaller equivalent set, such as the latest row per key or
    a sum. It is applied by ``merged`` and ``compact``. Each batch is clustered by the lookup columns in ``sought``,
    if any, so that a filter on the leading column skips most data. With ``in_segments``, each file is sorted
    independently instead: this avoids a shuffle, but such a filter reads a page from every file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: dict[str, str],
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_by: Sequence[str] = (),
        sought: Sequence[str] = (),
        in_segments: bool = False,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._types = dict(types)
        self._merge = merge
        self._partition_by = list(partition_by)
        self._sought = list(sought)
        self._in_segments = in_segments
        self._journal = _commits(spark, path)

    def create(self) -> None:
        """Create the table if it does not exist. Raises ``SchemaError`` if it exists with a different schema."""
        if not self.batches() and self._journal.newest() is None:
            self._commit([])

    def batches(self) -> list[Batch]:
        commit = self._journal.newest()
        if commit is None:
            if any(
                name.startswith(f"{BATCH_NO}=")
                for name in SharedPath(self._spark, self._path).names()
            ):
                raise FileNotFoundError(
                    f"{self._path} has batches but no commit record"
                )
            return []
        if commit["schema"] != self._types:
            raise SchemaError(
                f"{self._path} has the schema ({to_ddl(commit['schema'])}), not ({to_ddl(self._types)})"
            )
        return [
            Batch(entry["number"], entry["folder"], entry["token"])
            for entry in commit["batches"]
        ]

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read all rows of the given batches with their ``batch_no``. Defaults to all committed batches."""
        paths = [
            f"{self._path}/{batch.folder}"
            for batch in (self.batches() if batches is None else batches)
        ]
        reader = self._spark.read.schema(
            to_ddl({**self._types, BATCH_NO: "int", "attempt": "string"})
        )
        reader = reader.option("basePath", self._path) if paths else reader
        return reader.parquet(*paths).select(*self._types, BATCH_NO)

    def merged(self) -> DataFrame:
        """Return the merged rows of all batches. Each individual batch must already be in merged form."""
        batches = self.batches()
        rows = self.read(batches)
        return (self._merge(rows) if len(batches) > 1 else rows).select(*self._types)

    def newest(
        self,
        keys: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Apply ``prefilter``, then return the rows from the latest batch for each key."""
        batches = self.batches()
        rows = prefilter(self.read(batches))
        return (
            get_latest_batch_rows(rows, keys, prefilter(self.read(batches[1:])))
            if len(batches) > 1
            else rows
        )

    def stage(self, rows: DataFrame, token: str | None = None) -> StagedBatch:
        """Stage the next batch. If the last batch has the same ``token``, this is a replay that will replace it."""
        prior_batches = self._without(token)
        if not prior_batches:
            self.create()
        return self._write(
            rows,
            prior_batches,
            prior_batches[-1].number + 1 if prior_batches else 1,
            token,
        )

    def extend(self, staged: StagedBatch, rows: DataFrame) -> StagedBatch:
        """Append rows to an uncommitted batch, such as aggregates of its contents."""
        self._writer(rows).mode("append").parquet(staged.folder.path)
        return replace(staged, rows=self.read([staged.batch]))

    def commit(self, staged: StagedBatch) -> None:
        self._commit([*staged.earlier, staged.batch])

    def append(self, rows: DataFrame, token: str | None = None) -> DataFrame:
        """Write and commit the next batch, and return a DataFrame that reads from it."""
        staged = self.stage(rows, token)
        self.commit(staged)
        return staged.rows

    def withdraw(self, token: str | None) -> None:
        """Roll back the last batch if a failed attempt committed it with ``token``."""
        if (batches := self._without(token)) != self.batches():
            self._commit(batches)

    def seal(self, unless: str | None = None) -> None:
        """Clear the last batch's token so that it cannot be replaced. No-op if the token equals ``unless``."""
        batches = self.batches()
        if batches and batches[-1].token not in (None, unless):
            self._commit([*batches[:-1], replace(batches[-1], token=None)])

    def compact(self, n_spared: int = 0) -> None:
        """Compact all batches after the first ``n_spared`` into one. Old files are retained for active readers."""
        batches = self.batches()
        if len(batches) > n_spared + 1:
            rows = self._merge(self.read(batches[n_spared:])).select(*self._types)
            self.commit(self._write(rows, batches[:n_spared], batches[-1].number, None))

    def compact_if_due(self) -> None:
        """Compact once ``MOST_BATCHES`` is exceeded. Skips the first batch, which usually holds nearly all rows."""
        if len(self.batches()) > MOST_BATCHES:
            self.compact(n_spared=1)

    def _without(self, token: str | None) -> list[Batch]:
        batches = self.batches()
        return (
            batches[:-1]
            if token is not None and batches and batches[-1].token == token
            else batches
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if dict(rows.dtypes) != self._types:
            raise SchemaError(
                f"{self._path} takes ({to_ddl(self._types)}), not ({to_ddl(dict(rows.dtypes))})"
            )
        if not self._sought:
            return rows.write.options(**COMPRESSION).partitionBy(*self._partition_by)
        sort_columns = [*self._partition_by, *self._sought]
        rows = (
            rows.sortWithinPartitions(*sort_columns)
            if self._in_segments
            else cluster_by_keys(rows, *sort_columns)
        )
        return rows.write.options(**LOOKUP_OPTIONS).partitionBy(*self._partition_by)

    def _write(
        self,
        rows: DataFrame,
        prior_batches: list[Batch],
        number: int,
        token: str | None,
    ) -> StagedBatch:
        writer = self._writer(rows)
        attempt_dir = UniqueDirectory(
            self._spark, f"{self._path}/{BATCH_NO}={number}", "attempt="
        )
        writer.parquet(attempt_dir.path)
        batch = Batch(number, f"{BATCH_NO}={number}/{attempt_dir.name}", token)
        return StagedBatch(self.read([batch]), batch, prior_batches, attempt_dir)

    def _commit(self, batches: list[Batch]) -> None:
        self._journal.append(
            {"schema": self._types, "batches": [asdict(batch) for batch in batches]}
        )
