"""Incremental sync: extract changes since the saved cursor, load them, and only then save the new cursor."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, inline, lit, struct

from docloom.cursor import INITIAL_CURSOR, Cursor
from docloom.functions.times import timestamp_literal
from docloom.model import (
    INDEX_NAME,
    POLL_SECONDS,
    TYPES_WITH_DIRECTORS,
    get_document_types,
)
from docloom.operators.changes import (
    build_changed_documents,
    extract_changed_subset,
    due_keys,
)
from docloom.operators.films import FILMS, FILMS_WITH_DIRECTORS
from docloom.operators.joins import lookup_join
from docloom.operators.nesting import CHANGE_TIME, NestingSpec, build_nested_documents
from docloom.operators.versions import compare_documents
from docloom.retry import Backoff
from docloom.scratch import materialize, scratch_scope
from docloom.sinks.batches import BatchTable, get_latest_batch_rows
from docloom.sinks.search_server import SearchServer, deliver
from docloom.sinks.state import CursorStore
from docloom.sinks.target import ChangeSet, DocumentTarget, LoadResult
from docloom.sources.catalog import Catalog
from docloom.sources.database import Database

log = logging.getLogger(__name__)

# Callback that sends a batch's changes downstream. It may receive the same changes more than once.
Forward = Callable[[ChangeSet], object]

# Maximum retries of a poll after an outage, for jobs with a finite number of polls.
POLL_RETRIES = 8


@dataclass(frozen=True)
class Sync:
    """Keeps a target in sync with a catalogue. Instances are stateless, so a restart just creates a new ``Sync``.

    ``forward`` receives each batch's changes after they are stored and before the cursor is saved, for
    example to send them to a search server. If it fails or the job crashes, the next poll re-reads the batch
    and overwrites the earlier attempt. Once its cursor is saved, a batch is sealed and never replaced.
    """

    target: DocumentTarget
    state: CursorStore
    forward: Forward | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        target_dir: str,
        state_dir: str,
        forward: Forward | None = None,
        **target_settings,
    ) -> "Sync":
        return cls(
            DocumentTarget(spark, target_dir, **target_settings),
            CursorStore(spark, state_dir),
            forward,
        )

    @classmethod
    def under(cls, spark: SparkSession, folder: str, **settings) -> "Sync":
        """Create a sync that stores its target and cursor in subdirectories of ``folder``."""
        return cls.at(spark, f"{folder}/{INDEX_NAME}", f"{folder}/state", **settings)

    @property
    def nesting(self) -> NestingSpec:
        """The nesting spec for the target's document schema."""
        return (
            FILMS_WITH_DIRECTORS
            if self.target.fields == TYPES_WITH_DIRECTORS
            else FILMS
        )

    def poll(
        self,
        catalog: Catalog,
        limit: int | None = None,
        until: datetime | None = None,
        complete_until: datetime | None = None,
        look_back: timedelta | None = None,
    ) -> LoadResult | None:
        """Load the pending documents as one batch, or return None if there are none.

        ``limit`` and ``until`` cap the batch by document count and change time, respectively.
        ``complete_until`` is a watermark for sources whose latest changes may not all be visible yet: newer
        documents are loaded, but the cursor stops there, so the next poll re-reads that interval. ``look_back``
        handles late data without a clock: reading starts that long before the cursor, which never moves back.
        """
        if look_back and limit is not None:
            raise ValueError(
                "pages that each start before the cursor might never get past it"
            )
        if not catalog.has_films():
            log.warning("the source has no films; nothing is loaded")
            return None
        self.target.table.create()
        cursor = self.state.load() or INITIAL_CURSOR
        # The previous poll may have crashed between saving its cursor and sealing its batch.
        self.target.table.seal(unless=cursor.to_state())
        lower_bound = cursor.earlier_by(look_back) if look_back else cursor
        keys = due_keys(self.nesting, catalog.tables_and_copies(), lower_bound, limit)
        if keys is not None and keys.isEmpty():
            return None

        changed_docs = build_changed_documents(
            self.nesting, catalog.tables(), lower_bound, keys
        )
        if until is not None:
            changed_docs = changed_docs.filter(
                col(CHANGE_TIME) <= timestamp_literal(until)
            )
        result = self.target.load(changed_docs, token=cursor.to_state())
        if result is None:
            return None
        if self.forward is not None:
            self.forward(ChangeSet(result.documents, batch_no=result.batch_no))

        next_cursor = (
            result.last
            if result.n_loaded + result.n_rejected == limit
            else Cursor(result.last.at)
        )
        if complete_until is not None and next_cursor.at > complete_until:
            next_cursor = Cursor(complete_until)
        self.state.save(
            cursor if look_back and next_cursor.at < cursor.at else next_cursor
        )
        self.target.table.seal()
        log.info(
            "batch %d: %d loaded, %d quarantined",
            result.batch_no,
            result.n_loaded,
            result.n_rejected,
        )
        return result

    def poll_database(
        self,
        spark: SparkSession,
        database: Database,
        limit: int | None = None,
        complete_until: datetime | None = None,
    ) -> LoadResult | None:
        """Poll a live database once, reading the rows needed for changed films. An idle poll runs a single query.

        The five tables cannot be scanned in one transaction, so the latest timestamp is read first as a high-water
        mark. The cursor never passes it, so rows edited during the scans are read again by the next poll.
        """
        high_watermark = database.newest_stamp(spark)
        cursor = self.state.load() or INITIAL_CURSOR
        if (
            high_watermark is None
            or high_watermark < cursor.at
            or cursor == Cursor(high_watermark)
        ):
            return None
        snapshot = (
            database.snapshot(spark)
            if cursor == INITIAL_CURSOR
            else self._copy_changes(spark, database, cursor)
        )
        if not snapshot.has_films():
            return None
        return self.poll(
            snapshot,
            limit,
            complete_until=min(high_watermark, complete_until or high_watermark),
        )

    def _copy_changes(
        self, spark: SparkSession, database: Database, cursor: Cursor
    ) -> Catalog:
        return database.patiently(
            lambda: Catalog(
                **extract_changed_subset(
                    self.nesting, database.catalog(spark).tables(), cursor
                )
            )
        )

    def repair(self, catalog: Catalog) -> DataFrame:
        """Reconcile the target with a full load, rewriting only mismatched documents. Return their ``(id, status)``.

        This picks up changes a cursor cannot detect: deletes, link edits and backdated edits. The cursor is unchanged.
        Changes are forwarded before they are stored, so the next repair finds them again if forwarding fails.
        """
        source_docs = build_nested_documents(self.nesting, catalog.tables())
        is_loadable = INITIAL_CURSOR.precedes() & self.target.rejection.isNull()
        mismatches = compare_documents(
            self.target.documents(), source_docs.filter(is_loadable)
        )
        if not catalog.has_films():
            log.warning("the source has no films; the target is left as it is")
            mismatches = mismatches.filter(lit(False))
        # Compare the documents and select the mismatched ones in one query, so both steps reuse the same shuffles.
        statuses_by_id = mismatches.groupBy("id").agg(
            collect_list("status").alias("statuses")
        )
        docs_by_id = (
            source_docs.filter(INITIAL_CURSOR.precedes())
            .groupBy("id")
            .agg(collect_list(struct("*")).alias("documents"))
        )
        mismatched_docs = materialize(
            statuses_by_id.join(docs_by_id.hint("merge"), "id", "left"),
            "wrong-documents",
        )
        mismatches = mismatched_docs.select("id", explode("statuses").alias("status"))
        if mismatches.isEmpty():
            return mismatches

        rebuilt_docs = mismatched_docs.select(inline("documents"))
        if self.forward is not None:
            self.forward(
                ChangeSet(
                    rebuilt_docs.filter(is_loadable),
                    mismatches.filter(col("status") == "orphan").select("id"),
                )
            )
        self.target.refresh(mismatches.select("id"), rebuilt_docs)
        return mismatches

    def resend(self, catalog: Catalog, extra_ids: DataFrame | None = None) -> None:
        """Rebuild and reload the quarantined films, plus any ``id`` in ``extra_ids``, from the current source.

        The cursor is unchanged. Films that are now deleted or have no timestamp leave the quarantine; films that
        are rejected again remain with the new reason. If forwarding or storing fails, nothing changes.
        """
        ids = self.target.quarantine().select("id")
        ids = materialize(
            ids if extra_ids is None else ids.union(extra_ids.select("id")).distinct(),
            "refused-films",
        )
        if ids.isEmpty():
            return
        rebuilt_docs = materialize(
            build_nested_documents(self.nesting, catalog.tables(), ids).filter(
                INITIAL_CURSOR.precedes()
            ),
            "rebuilt",
        )
        if self.forward is not None:
            self.forward(ChangeSet(rebuilt_docs.filter(self.target.rejection.isNull())))
        self.target.retry(ids, rebuilt_docs)


@dataclass(frozen=True)
class SearchServerSink:
    """A ``Forward`` that sends changes to a search server and records rejected documents under ``refused_dir``."""

    server: SearchServer
    refused_dir: str

    def _answers(self, spark: SparkSession) -> BatchTable:
        types = {"id": "string", "status": "int", "error": "string"}
        return BatchTable(
            spark,
            self.refused_dir,
            types,
            lambda log: get_latest_batch_rows(log, ["id"]),
        )

    def refused(self, spark: SparkSession) -> DataFrame:
        """Return ``(id, status, error)`` for films whose latest document the server rejected, for ``Sync.resend``."""
        return self._answers(spark).merged().filter(col("error").isNotNull())

    def __call__(self, changes: ChangeSet) -> None:
        spark = changes.documents.sparkSession
        self.server.create_index(get_document_types(changes.documents.columns))
        responses = deliver(changes.documents, self.server, changes.removed).select(
            "id", "status", "error"
        )
        resolved = lookup_join(
            responses.filter(col("error").isNull()),
            self.refused(spark).select("id"),
            "id",
            "left_semi",
        )
        status_updates = responses.filter(col("error").isNotNull()).union(resolved)
        if not status_updates.isEmpty():
            log.warning(
                "the list of refused documents in %s has changed", self.refused_dir
            )
            self._answers(spark).append(status_updates)
            self._answers(spark).compact_if_due()


def run_polling_loop(
    spark: SparkSession,
    sync: Sync,
    poll: Callable[[Sync], object],
    n_polls: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> None:
    """Poll indefinitely, or ``n_polls`` times, sleeping between polls.

    Only database and search server outages are retried. Retries are unlimited only when ``n_polls`` is None.
    """

    def poll_and_compact() -> None:
        with scratch_scope(spark):
            poll(sync)
            sync.target.table.compact_if_due()

    for poll_no in count(1):
        Backoff(retries=None if n_polls is None else POLL_RETRIES, sleep=sleep).call(
            poll_and_compact
        )
        if poll_no == n_polls:
            return
        sleep(POLL_SECONDS)
