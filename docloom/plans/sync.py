"""End-to-end sync jobs, from the source tables to a persisted target and its saved cursor.

``backfill_movies``, ``incremental_sync``, ``repair_target`` and ``full_reindex`` are production jobs. The others
simulate multiple runs in a new directory to show how edits, interruptions and failures affect a target.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from docloom.cursor import INITIAL_CURSOR, Cursor
from docloom.functions.times import timestamp_literal
from docloom.jobs.reindex import VersionedTarget
from docloom.jobs.sync import Sync
from docloom.model import DOCUMENT_FIELDS, INDEX_NAME, PAGE_SIZE, TYPES_WITH_DIRECTORS
from docloom.operators.edits import apply_edits, compute_lag_percentile
from docloom.operators.films import loadable_documents
from docloom.operators.joins import flag_matching_keys, lookup_join, bloom_prefilter
from docloom.operators.nesting import CHANGE_TIME
from docloom.operators.versions import compare_documents
from docloom.scratch import materialize, scratch_folder
from docloom.session import run_concurrently
from docloom.sinks.batches import BATCH_NO
from docloom.sinks.target import ChangeSet, LoadResult
from docloom.sources.catalog import Catalog, read_checked_catalog
from docloom.sources.tables import read_table

__all__ = [
    "backfill_movies",
    "full_reindex",
    "incremental_sync",
    "look_back_sync",
    "polling_sync_ledger",
    "repair_target",
    "replay_failed_load",
    "resend_refused",
    "resume_after_stop",
    "sync_after_edits",
    "sync_drift_audit",
]

WEEKLY_POLLS = tuple(
    datetime(2024, 1, 1, tzinfo=UTC) + timedelta(weeks=week) for week in range(6)
)
FIRST_BATCH_END = datetime(2023, 12, 1, tzinfo=UTC)


class SimulatedFailure(RuntimeError):
    """Raised intentionally to simulate a crash."""


def _cursor_timestamp(cursor: Cursor | None) -> Column:
    return timestamp_literal(None if cursor is None else cursor.at)


def _is_written_by(load_result: LoadResult | None) -> Column:
    return lit(False) if load_result is None else col(BATCH_NO) == load_result.batch_no


def _create_sync(
    spark: SparkSession, target_dir: str | None, state_dir: str | None
) -> Sync:
    folder = scratch_folder(spark, "sync")
    return Sync.at(
        spark, target_dir or f"{folder}/{INDEX_NAME}", state_dir or f"{folder}/state"
    )


def backfill_movies(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Run the initial load: write every film with a change timestamp to the target and save the cursor.

    Returns the target with the saved cursor. Films whose rating is invalid for the index are quarantined, and an
    empty source aborts the run. Rerunning with the same directories is a no-op.
    """
    sync = _create_sync(spark, target_dir, state_dir)
    sync.poll(read_checked_catalog(spark, data_dir))
    saved_cursor = _cursor_timestamp(sync.state.load()).alias("saved_cursor")
    return sync.target.documents().select(*DOCUMENT_FIELDS, CHANGE_TIME, saved_cursor)


def incremental_sync(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    state_dir: str | None = None,
    job_name: str = INDEX_NAME,
) -> DataFrame:
    """Rebuild and upsert the films that changed since the saved cursor.

    A new target is bootstrapped from the documents in ``loaded_movies`` and the job's cursor in ``sync_state``.
    Returns the target with this run's ``action`` for each document: inserted, updated or kept.
    """
    sync = _create_sync(spark, target_dir, state_dir)

    def bootstrap_cursor() -> None:
        state_row = (
            read_table(spark, data_dir, "sync_state")
            .filter(col("job_name") == job_name)
            .first()
        )
        sync.state.adopt(None if state_row is None else state_row.content)

    catalog, *_ = run_concurrently(
        spark,
        lambda: read_checked_catalog(spark, data_dir),
        lambda: sync.target.adopt(read_table(spark, data_dir, "loaded_movies")),
        bootstrap_cursor,
    )
    existing_ids = sync.target.documents().select("id", lit(True).alias("was_known"))
    is_written = _is_written_by(sync.poll(catalog))
    action = (
        when(~is_written, "kept")
        .when(col("was_known"), "updated")
        .otherwise("inserted")
    )
    saved_cursor = _cursor_timestamp(sync.state.load() or INITIAL_CURSOR)
    documents = sync.target.documents().join(existing_ids, "id", "left")
    return documents.select(
        *DOCUMENT_FIELDS, action.alias("action"), saved_cursor.alias("saved_cursor")
    )


def repair_target(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert missing documents, update stale ones and delete orphans, leaving all others unchanged.

    A new target is bootstrapped from the documents in ``loaded_movies``. Returns the target with each document's
    repair reason in ``repaired``: missing, stale or null.
    """
    sync = _create_sync(spark, target_dir, None)
    sync.target.adopt(read_table(spark, data_dir, "loaded_movies"))
    repaired = sync.repair(read_checked_catalog(spark, data_dir)).toDF("id", "repaired")
    return (
        sync.target.documents()
        .join(repaired, "id", "left")
        .select(*DOCUMENT_FIELDS, "repaired")
    )


def _sync_across_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, Catalog]:
    """Sync before and after applying all edits. Returns the documents with ``run_no``, and the edited catalog."""
    folder = out_dir or scratch_folder(spark, "sync")
    catalog = read_checked_catalog(spark, data_dir)
    edited_catalog, _ = run_concurrently(
        spark,
        lambda: apply_edits(catalog, read_table(spark, data_dir, "catalog_edits")),
        lambda: Sync.under(spark, folder).poll(catalog),
    )
    second_run = Sync.under(spark, folder)
    run_no = when(_is_written_by(second_run.poll(edited_catalog)), 2).otherwise(1)
    return (
        second_run.target.documents().select(
            *DOCUMENT_FIELDS, CHANGE_TIME, run_no.alias("run_no")
        ),
        edited_catalog,
    )


def sync_after_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load, apply all edits to the source, and sync again. Returns the target with the run that wrote each film."""
    return _sync_across_edits(spark, data_dir, out_dir)[0]


def sync_drift_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the documents that differ between ``sync_after_edits`` and a full load of the edited source.

    A cursor-based sync cannot detect deletes, link edits or backdated edits, so these films need a repair.
    """
    synced_documents, edited_catalog = _sync_across_edits(spark, data_dir, out_dir)
    return compare_documents(
        synced_documents, loadable_documents(edited_catalog)
    ).select(
        "id",
        "status",
        "differing_fields",
        col("stored")[CHANGE_TIME].alias("synced_update_at"),
        col("expected")[CHANGE_TIME].alias("fresh_update_at"),
    )


@dataclass(frozen=True)
class PollRecord:
    """The starting cursor and result of one poll in a series."""

    number: int
    at: datetime
    cursor: Cursor
    load: LoadResult | None
    n_batches: int
    cursor_after: Cursor | None

    def record(self) -> Column:
        return struct(
            lit(self.number).alias("poll_no"),
            timestamp_literal(self.at).alias("polled_at"),
            lit(self.load.n_loaded if self.load else 0)
            .cast("bigint")
            .alias("n_loaded"),
            lit(self.load.n_rejected if self.load else 0)
            .cast("bigint")
            .alias("n_rejected"),
            lit(self.load.batch_no if self.load else 0).alias(BATCH_NO),
            lit(self.n_batches).alias("n_batches"),
            _cursor_timestamp(self.cursor_after).alias("cursor_after"),
        )


def _run_polls(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    times: Sequence[datetime],
    **settings,
) -> list[PollRecord]:
    """Poll a snapshot of the source as of each of ``times``. Each poll resumes from persisted state only."""
    catalog = read_checked_catalog(spark, data_dir)
    edits = read_table(spark, data_dir, "catalog_edits")
    visible_edits = (
        edits.filter(col("committed_at") <= timestamp_literal(poll_time))
        for poll_time in times
    )
    snapshots = run_concurrently(
        spark,
        *(partial(apply_edits, catalog, committed) for committed in visible_edits),
    )
    polls = []
    for poll_no, (poll_time, snapshot) in enumerate(zip(times, snapshots), 1):
        sync = Sync.under(spark, folder)
        cursor = sync.state.load() or INITIAL_CURSOR
        result = sync.poll(snapshot, **settings)
        polls.append(
            PollRecord(
                poll_no,
                poll_time,
                cursor,
                result,
                len(sync.target.table.batches()),
                sync.state.load(),
            )
        )
    return polls


def _summarize_polls(polls: list[PollRecord], entries: DataFrame) -> DataFrame:
    """Return metrics for each poll, including the number of films it inserted and the running total."""
    first_batches = entries.groupBy("id").agg(F.min(BATCH_NO).alias(BATCH_NO))
    insert_counts = (
        first_batches.groupBy(BATCH_NO)
        .count()
        .agg(collect_list(struct("*")).alias("arrivals"))
    )

    def count_inserted(predicate: Callable[[Column], Column]) -> Column:
        counts = F.filter("arrivals", lambda batch: predicate(batch[BATCH_NO]))["count"]
        return aggregate(
            counts, lit(0).cast("bigint"), lambda total, count: total + count
        )

    n_inserted = count_inserted(lambda batch_no: batch_no == col(BATCH_NO))
    return insert_counts.select(
        "arrivals", inline(array(*(poll.record() for poll in polls)))
    ).select(
        "poll_no",
        "polled_at",
        (col("n_loaded") + col("n_rejected")).alias("n_due"),
        "n_rejected",
        n_inserted.alias("n_inserted"),
        (col("n_loaded") - n_inserted).alias("n_updated"),
        count_inserted(lambda batch_no: batch_no <= col("n_batches")).alias("n_target"),
        "cursor_after",
    )


def polling_sync_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    times: Sequence[datetime] = WEEKLY_POLLS,
) -> DataFrame:
    """Poll source snapshots at regular intervals as edits are committed, and return metrics for each poll."""
    folder = out_dir or scratch_folder(spark, "sync")
    return _summarize_polls(
        _run_polls(spark, data_dir, folder, times),
        Sync.under(spark, folder).target.entries(),
    )


def _find_late_edits(
    edits: DataFrame, polls: list[PollRecord], look_back: timedelta
) -> DataFrame:
    """Count, per poll, newly visible edits timestamped at or before its cursor, and those in its lookback window."""

    def poll_if_visible(poll: PollRecord) -> Column:
        cursor = timestamp_literal(poll.cursor.at)
        bound = timestamp_literal(poll.cursor.earlier_by(look_back).at)
        poll_struct = struct(
            lit(poll.number).alias("poll_no"),
            cursor.alias("cursor"),
            bound.alias("bound"),
        )
        return when(col("committed_at") <= timestamp_literal(poll.at), poll_struct)

    edits_with_poll = edits.select(
        "edit_id", "updated_at", coalesce(*map(poll_if_visible, polls)).alias("poll")
    )
    late_edits = edits_with_poll.filter(
        col("updated_at") <= col("poll.cursor")
    ).distinct()
    return late_edits.groupBy("poll.poll_no").agg(
        F.count("*").alias("n_late_edits"),
        count_if(col("updated_at") > col("poll.bound")).alias("n_recovered_edits"),
    )


def _find_recovered_films(polls: list[PollRecord], revisions: DataFrame) -> DataFrame:
    """Return a ``poll_no`` for each new or changed document that a poll loaded from at or before its cursor."""
    poll_numbers = (
        when(_is_written_by(poll.load) & ~poll.cursor.precedes(), poll.number)
        for poll in polls
    )
    return revisions.select(coalesce(*poll_numbers).alias("poll_no")).dropna()


def look_back_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    times: Sequence[datetime] = WEEKLY_POLLS,
    percent: int = 99,
) -> DataFrame:
    """Poll with a lookback window set to the given percentile of commit lag, and count recovered edits and films."""
    folder = out_dir or scratch_folder(spark, "sync")
    edits = read_table(spark, data_dir, "catalog_edits")
    lag_us = compute_lag_percentile(edits, percent)
    look_back = timedelta(microseconds=lag_us)
    polls = _run_polls(spark, data_dir, folder, times, look_back=look_back)
    target = Sync.under(spark, folder).target
    recovered_by_poll = _find_recovered_films(polls, target.revisions()).groupBy(
        "poll_no"
    )
    metrics = (
        "n_due",
        "n_rejected",
        "n_late_edits",
        "n_recovered_edits",
        "n_recovered_films",
        "n_target",
    )
    return (
        _summarize_polls(polls, target.entries())
        .join(_find_late_edits(edits, polls, look_back), "poll_no", "left")
        .join(
            recovered_by_poll.agg(F.count("*").alias("n_recovered_films")),
            "poll_no",
            "left",
        )
        .select(
            "poll_no",
            "polled_at",
            lit(lag_us).cast("bigint").alias("look_back_micros"),
            *metrics,
            "cursor_after",
        )
        .fillna(0, subset=metrics)
    )


def resend_refused(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    most_people: int = 20,
) -> DataFrame:
    """Load with a size limit, remove the limit, apply all edits to the source, and reprocess quarantined films.

    Returns each initially quarantined film with its original rejection reason, its outcome (loaded, refused or
    withdrawn), and its document if it was loaded.
    """
    folder = out_dir or scratch_folder(spark, "sync")
    catalog = read_checked_catalog(spark, data_dir)
    first_run = Sync.under(spark, folder, most_people=most_people)
    first_run.poll(catalog)
    rejected = materialize(
        first_run.target.quarantine().select("id", col("reason").alias("first_reason")),
        "refused",
    )

    sync = Sync.under(spark, folder)
    sync.resend(apply_edits(catalog, read_table(spark, data_dir, "catalog_edits")))
    outcome = when(col("reason").isNotNull(), "refused").when(
        col(BATCH_NO).isNotNull(), "loaded"
    )
    return (
        lookup_join(
            rejected,
            bloom_prefilter(sync.target.documents(), rejected, "id"),
            "id",
            "left",
        )
        .join(sync.target.quarantine().select("id", "reason"), "id", "left")
        .select(
            *DOCUMENT_FIELDS,
            CHANGE_TIME,
            "first_reason",
            outcome.otherwise("withdrawn").alias("outcome"),
        )
        .withColumn("saved_cursor", _cursor_timestamp(sync.state.load()))
    )


def resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate restarts: load one page in each of two runs, load the rest in a third, then poll once more.

    The runs share only persisted state. Returns every entry written, with its ``run_no``. Each film appears
    exactly once, even when a page boundary falls between films with the same change timestamp.
    """
    folder = out_dir or scratch_folder(spark, "sync")
    catalog = read_checked_catalog(spark, data_dir)
    for limit in (PAGE_SIZE, PAGE_SIZE, None, None):
        Sync.under(spark, folder).poll(catalog, limit)
    entries = Sync.under(spark, folder).target.entries()
    return entries.select(*DOCUMENT_FIELDS, CHANGE_TIME, col(BATCH_NO).alias("run_no"))


def replay_failed_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_batch_end: datetime = FIRST_BATCH_END,
) -> DataFrame:
    """Load in two batches, crash between writing the second and saving its cursor, and restart.

    Returns the final target with the cursor read at restart and the cursor saved afterwards.
    """
    folder = out_dir or scratch_folder(spark, "sync")
    catalog = read_checked_catalog(spark, data_dir)

    def simulate_crash(_: ChangeSet) -> None:
        raise SimulatedFailure("the batch is written and its cursor is not saved")

    sync = Sync.under(spark, folder)
    # An empty first batch is not stored, but still counts in the reported batch numbers.
    batch_no_offset = 0 if sync.poll(catalog, until=first_batch_end) else 1
    with suppress(SimulatedFailure):
        replace(sync, forward=simulate_crash).poll(catalog)

    restarted_sync = Sync.under(spark, folder)
    cursor_at_restart = restarted_sync.state.load()
    restarted_sync.poll(catalog)
    return restarted_sync.target.documents().select(
        *DOCUMENT_FIELDS,
        CHANGE_TIME,
        (col(BATCH_NO) + batch_no_offset).alias("batch_no"),
        _cursor_timestamp(cursor_at_restart).alias("cursor_at_restart"),
        _cursor_timestamp(restarted_sync.state.load()).alias("saved_cursor"),
    )


def full_reindex(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reindex the edited source into a new target with nested ``directors``, and switch readers to it.

    Until the switch, or if the rebuild fails, readers see the documents from ``loaded_movies``. Returns the new
    target, with ``was_loaded`` indicating whether each film was in the old one.
    """
    load_log = read_table(spark, data_dir, "loaded_movies")
    versioned_target = VersionedTarget(
        spark, out_dir or scratch_folder(spark, "reindex")
    )
    versioned_target.adopt(load_log)
    edited_catalog = apply_edits(
        read_checked_catalog(spark, data_dir),
        read_table(spark, data_dir, "catalog_edits"),
    )
    documents = versioned_target.rebuild(
        edited_catalog, TYPES_WITH_DIRECTORS
    ).target.documents()
    old_ids = materialize(load_log.select("id").distinct(), "loaded-films")
    return flag_matching_keys(
        documents.select(*TYPES_WITH_DIRECTORS, CHANGE_TIME), old_ids, "was_loaded"
    )
