"""Run the streaming jobs by replaying stored tables.

Each table's files serve as the streaming source. When rerun with the same ``out_dir``, a query resumes from its
checkpoint and processes only new files. To monitor a directory continuously, start the same jobs from
``docloom.streaming`` or the command line.
"""

from pyspark.sql import DataFrame, SparkSession

from docloom.plans.search import saved_searches
from docloom.scratch import scratch_folder
from docloom.sources.catalog import read_checked_catalog
from docloom.sources.tables import read_table, table_path
from docloom.streaming.documents import (
    BulkIngest,
    GenreCounts,
    IndexRefresh,
    SearchAlerts,
)
from docloom.streaming.edits import EditBursts, EditIngestion, EditRates, RebuildQueue
from docloom.streaming.job import StreamJob
from docloom.streaming.sync import ContinuousSync

__all__ = [
    "continuous_sync",
    "stream_bulk_load",
    "stream_edit_bursts",
    "stream_edit_landing",
    "stream_edit_rates",
    "stream_genre_counts",
    "stream_index_refresh",
    "stream_search_alerts",
    "stream_touched_films",
]

JOBS: dict[str, type[StreamJob]] = {
    "sync": ContinuousSync,
    "edit-landing": EditIngestion,
    "touched-films": RebuildQueue,
    "edit-rates": EditRates,
    "edit-bursts": EditBursts,
    "bulk-load": BulkIngest,
    "index-refresh": IndexRefresh,
    "genre-counts": GenreCounts,
    "search-alerts": SearchAlerts,
}


def open_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, path: str, **settings
) -> StreamJob:
    """Instantiate the job at ``path``, loading the static tables it needs from ``data_dir``."""
    if job in (ContinuousSync, RebuildQueue):
        settings["catalog"] = read_checked_catalog(spark, data_dir)
    if job in (IndexRefresh, SearchAlerts):
        settings["stop_words"] = read_table(spark, data_dir, "stop_words")
    if job is SearchAlerts:
        settings["searches"] = saved_searches(spark, data_dir, "match")
    return job(spark, path, **settings)


def _replay_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    stream_job = open_job(
        job, spark, data_dir, out_dir or scratch_folder(spark, "stream")
    )
    # File streams need a directory or glob, not a single file. A {name} glob matches both file and directory tables.
    stream_job.drain(table_path(data_dir, f"{{{job.source}}}"))
    return stream_job.result()


def continuous_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the catalog, then sync the target from the edit stream. The final state matches a full reload."""
    return _replay_job(ContinuousSync, spark, data_dir, out_dir)


def stream_edit_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the edit stream into a table partitioned by commit date, writing each edit exactly once."""
    return _replay_job(EditIngestion, spark, data_dir, out_dir)


def stream_touched_films(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue the films affected by each edit for rebuild, resolving person and genre edits through the link tables."""
    return _replay_job(RebuildQueue, spark, data_dir, out_dir)


def stream_edit_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count edits, deletes and lagging timestamps per hour and table."""
    return _replay_job(EditRates, spark, data_dir, out_dir)


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize rapid edits to the same row into bursts that each need only one rebuild."""
    return _replay_job(EditBursts, spark, data_dir, out_dir)


def stream_bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load bulk lines as they arrive and return the outcome of each document line."""
    return _replay_job(BulkIngest, spark, data_dir, out_dir)


def stream_index_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the index from the document stream, replacing each film's previous postings."""
    return _replay_job(IndexRefresh, spark, data_dir, out_dir)


def stream_genre_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the film count and mean rating per genre as documents are upserted."""
    return _replay_job(GenreCounts, spark, data_dir, out_dir)


def stream_search_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved match searches against incoming documents, emitting one alert per search and film."""
    return _replay_job(SearchAlerts, spark, data_dir, out_dir)
