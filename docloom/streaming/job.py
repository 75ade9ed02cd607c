"""Base class for streaming jobs: file source, checkpointing, and idempotent replay of interrupted batches.

Results must be exact with duplicate and arbitrarily late rows, so no job uses a watermark. State is kept in
Parquet tables instead of the state store: each batch is aggregated map-side before any shuffle, which is needed
for skewed streams with a hot key, and the state can be queried like any other table.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docloom.model import POLL_SECONDS, to_ddl
from docloom.scratch import scratch_scope
from docloom.sinks.batches import BatchTable
from docloom.sources.tables import SCHEMAS


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``. A new instance resumes from them."""

    # The stream's source table and the columns to select from it (all by default).
    source: str
    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables: list[BatchTable] = []

    @abstractmethod
    def process(self, batch: DataFrame, token: str) -> None:
        """Process one micro-batch, appending to each of ``tables`` at most once, tagged with ``token``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def _table(
        self,
        name: str,
        column_types: dict[str, str],
        merge_fn,
        sought: Sequence[str] = (),
    ) -> BatchTable:
        self.tables.append(
            BatchTable(
                self.spark, f"{self.path}/{name}", column_types, merge_fn, sought=sought
            )
        )
        return self.tables[-1]

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Roll back any earlier attempt at this micro-batch, then process it. Spark replays unfinished batches."""
        token = f"micro-batch {batch_id}"
        with scratch_scope(self.spark):
            for table in self.tables:
                table.withdraw(token)
                table.compact_if_due()
            self.process(batch, token)

    def read(self, input_dir: str, max_files: int | None = None) -> DataFrame:
        """Stream Parquet files from ``input_dir`` and its subdirectories with the declared schema."""
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[self.source])).option(
            "recursiveFileLookup", True
        )
        return (
            reader
            if max_files is None
            else reader.option("maxFilesPerTrigger", max_files)
        ).parquet(input_dir)

    def start(self, stream: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers every poll interval with ``follow``."""
        trigger = (
            {"processingTime": f"{POLL_SECONDS} seconds"}
            if follow
            else {"availableNow": True}
        )
        return (
            stream.select(*self.columns)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, input_dir: str, max_files: int | None = None) -> None:
        """Process all pending files in ``input_dir`` and block until done."""
        self.start(self.read(input_dir, max_files)).awaitTermination()
