"""Fixed-schema target table with one current document per film and a quarantine for rejected documents."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from docloom.cursor import Cursor
from docloom.functions.times import from_micros
from docloom.model import DOCUMENT_TYPES, get_document_types
from docloom.operators.films import rejection_reason
from docloom.operators.nesting import CHANGE_TIME
from docloom.operators.versions import content_digest, current_entries
from docloom.sinks.batches import (
    BATCH_NO,
    BatchTable,
    get_latest_batch_rows,
    read_column_types,
)

# Possible outcomes of an entry in the target's log. Each batch is partitioned by outcome.
LOADED = "loaded"
REJECTED = "rejected"
REMOVED = "removed"
WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class LoadResult:
    """Result of loading one batch. ``last`` is the cursor of its latest document, including rejected ones."""

    batch_no: int
    n_loaded: int
    n_rejected: int
    last: Cursor | None
    documents: DataFrame


@dataclass(frozen=True)
class ChangeSet:
    """Changes that replicate one batch of the target: ``documents`` to upsert and ``removed`` ids to delete.

    Polls set ``batch_no``. A failed poll reuses the same number when retried.
    """

    documents: DataFrame
    removed: DataFrame | None = None
    batch_no: int | None = None


def _has_outcome(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


def _get_effective_entries(log: DataFrame) -> DataFrame:
    """Return the loaded and removed entries. Rejected and withdrawn entries never supersede a document."""
    return log.filter(_has_outcome(LOADED, REMOVED))


def _merge(log: DataFrame) -> DataFrame:
    return get_latest_batch_rows(_get_effective_entries(log), ["id"]).unionByName(
        get_latest_batch_rows(log, ["id"]).filter(_has_outcome(REJECTED, WITHDRAWN))
    )


def _get_loaded_documents(log: DataFrame) -> DataFrame:
    return log.filter(_has_outcome(LOADED)).drop("outcome", "reason")


def _build_log_entries(documents: DataFrame, reason: Column) -> DataFrame:
    if CHANGE_TIME not in documents.columns:
        documents = documents.withColumn(CHANGE_TIME, lit(None).cast("timestamp"))
    outcome = when(reason.isNull(), LOADED).otherwise(REJECTED)
    return documents.withColumns({"reason": reason.cast("string"), "outcome": outcome})


class DocumentTarget:
    """Merge-on-read table of documents upserted by id. Write cost scales with the batch size.

    Readers take the latest entry per film. A batch's documents, deletes and quarantined rows are committed
    atomically, and a batch that does not match the target's schema is rejected. ``fields`` defaults to the schema
    version stored at ``path``. Documents with more than ``most_people`` nested objects are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str] | None = None,
        most_people: int | None = None,
    ):
        self.fields = fields or get_document_types(read_column_types(spark, path) or ())
        self.rejection = rejection_reason(most_people)
        column_types = {
            **self.fields,
            CHANGE_TIME: "timestamp",
            "reason": "string",
            "outcome": "string",
        }
        self.table = BatchTable(
            spark, path, column_types, _merge, partition_by=["outcome"]
        )

    def is_new(self) -> bool:
        return not self.table.batches()

    def load(self, documents: DataFrame, token: str | None = None) -> LoadResult | None:
        """Upsert valid documents and quarantine the rest. Return None without committing if the input is empty."""
        staged = self.table.stage(_build_log_entries(documents, self.rejection), token)
        position = struct(unix_micros(CHANGE_TIME).alias("micros"), "id")
        n_loaded, n_rejected, max_position = staged.rows.agg(
            count_if(_has_outcome(LOADED)),
            count_if(_has_outcome(REJECTED)),
            F.max(position),
        ).first()
        if max_position is None:
            staged.folder.remove()
            return None
        self.table.commit(staged)
        cursor = (
            None
            if max_position.micros is None
            else Cursor(from_micros(max_position.micros), max_position.id)
        )
        return LoadResult(
            staged.batch.number,
            n_loaded,
            n_rejected,
            cursor,
            _get_loaded_documents(staged.rows),
        )

    def store(self, documents: DataFrame) -> DataFrame:
        """Upsert documents already accepted by a target, skipping validation, and return the stored rows."""
        return _get_loaded_documents(
            self.table.append(_build_log_entries(documents, lit(None)))
        )

    def adopt(self, load_log: DataFrame) -> None:
        """Initialize the target from a load log's current documents, unless it has already been written to."""
        if self.is_new():
            self.store(current_entries(load_log).select(*DOCUMENT_TYPES))

    def refresh(
        self, ids: DataFrame, documents: DataFrame, token: str | None = None
    ) -> ChangeSet:
        """Replace the films in ``ids`` with ``documents``, deleting those that have no valid document.

        Every id gets a tombstone, which does not affect a document written in the same batch. This avoids a
        write-time join to find the films without a document.
        """
        tombstones = ids.select("id", lit(REMOVED).alias("outcome"))
        entries = _build_log_entries(documents, self.rejection).unionByName(
            tombstones, allowMissingColumns=True
        )
        stored = self.table.append(entries, token)
        loaded = _get_loaded_documents(stored)
        return ChangeSet(
            loaded,
            stored.filter(_has_outcome(REMOVED))
            .select("id")
            .subtract(loaded.select("id")),
        )

    def retry(self, ids: DataFrame, documents: DataFrame) -> None:
        """Load ``documents`` for the films in ``ids``, and withdraw films without a document from quarantine.

        A single commit ensures no film leaves quarantine before it is stored. It is skipped if nothing would change.
        """
        entries = _build_log_entries(documents, self.rejection)
        quarantined = (
            self.quarantine()
            .withColumn("outcome", lit(REJECTED))
            .select(*entries.columns)
        )
        withdrawn = ids.join(documents, "id", "left_anti").withColumn(
            "outcome", lit(WITHDRAWN)
        )
        staged = self.table.stage(
            entries.subtract(quarantined).unionByName(
                withdrawn, allowMissingColumns=True
            )
        )
        if staged.rows.isEmpty():
            staged.folder.remove()
        else:
            self.table.commit(staged)

    def documents(self, until_batch: int | None = None) -> DataFrame:
        """Return each film's current document, with ``last_update_at`` and the ``batch_no`` that wrote it."""
        batch_filter = (
            lit(True) if until_batch is None else col(BATCH_NO) <= until_batch
        )
        return _get_loaded_documents(
            self.table.newest(
                ["id"], lambda log: _get_effective_entries(log).filter(batch_filter)
            )
        )

    def entries(self) -> DataFrame:
        """Return all documents loaded by committed batches, including superseded versions."""
        return _get_loaded_documents(self.table.read())

    def revisions(self) -> DataFrame:
        """Return ``(id, batch_no, last_update_at)`` for the ``entries`` that inserted or changed a document."""
        digest = when(_has_outcome(LOADED), content_digest()).alias("content")
        log = (
            _get_effective_entries(self.table.read())
            .select("id", BATCH_NO, CHANGE_TIME, digest)
            .repartition("id")
        )
        history = log.groupBy("id", BATCH_NO).agg(
            F.min(CHANGE_TIME).alias(CHANGE_TIME),
            collect_list("content").alias("after"),
        )
        history = history.withColumn(
            "before", lag("after").over(Window.partitionBy("id").orderBy(BATCH_NO))
        )
        new_digests = array_except("after", coalesce("before", array()))
        return history.withColumn("content", explode(new_digests)).select(
            "id", BATCH_NO, CHANGE_TIME
        )

    def quarantine(self) -> DataFrame:
        """Return the document and ``reason`` for each film whose latest entry was rejected."""
        return self.table.newest(["id"]).filter(_has_outcome(REJECTED)).drop("outcome")
