"""Target table for raw bulk requests: the latest document per id, plus an audit record for every document line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from docloom.model import DOCUMENT_FIELDS, DOCUMENT_TYPES
from docloom.operators.bulk import ACCEPTED, POSITION_COLUMNS, validate_documents
from docloom.operators.ranking import latest_per_key
from docloom.scratch import materialize
from docloom.sinks.batches import BATCH_NO, BatchTable

NO_ID = "no_id"

# Row kinds in a batch, each stored in its own partition. A receipt records the id of an accepted line.
DOCUMENT = "document"
QUARANTINED = "quarantined"
RECEIPT = "receipt"

_TYPES = {
    **DOCUMENT_TYPES,
    "imdb_rating": "float",
    "request_id": "bigint",
    "line_no": "bigint",
    "body": "string",
    "reason": "string",
    "kind": "string",
}


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _get_latest_documents(documents: DataFrame) -> DataFrame:
    return latest_per_key(documents, ["id"], struct(*POSITION_COLUMNS))


def _merge(log: DataFrame) -> DataFrame:
    log = log.drop(BATCH_NO)
    return _get_latest_documents(log.filter(_is_kind(DOCUMENT))).unionByName(
        log.filter(~_is_kind(DOCUMENT)).distinct()
    )


class BulkTarget:
    """A target that deduplicates by line position, not arrival order, so loads are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, _TYPES, _merge, partition_by=["kind"])

    def load(self, lines: DataFrame, token: str | None = None) -> None:
        """Validate the document lines, upsert those that pass and have an id, and quarantine the rest."""
        self.table.create()
        status = col("verdict")
        reason = when(status != ACCEPTED, status).when(
            col("document.id").isNull(), NO_ID
        )
        validated = validate_documents(lines).select(
            *POSITION_COLUMNS,
            reason.alias("reason"),
            when(reason.isNotNull(), col("body")).alias("body"),
            when(reason.isNull(), col("document")).alias("document"),
        )
        validated = materialize(validated, "judged-lines")
        accepted = validated.filter(col("reason").isNull()).select(
            "document.*", *POSITION_COLUMNS
        )
        documents = _get_latest_documents(accepted).withColumn("kind", lit(DOCUMENT))
        audit_records = validated.select(
            *POSITION_COLUMNS,
            "document.id",
            "body",
            "reason",
            when(col("reason").isNull(), RECEIPT).otherwise(QUARANTINED).alias("kind"),
        )
        self.table.append(
            documents.unionByName(audit_records, allowMissingColumns=True), token
        )

    def documents(self) -> DataFrame:
        """Return the current document for each id, with the position of its source line."""
        batches = self.table.batches()
        documents = (
            self.table.read(batches)
            .filter(_is_kind(DOCUMENT))
            .select(*DOCUMENT_FIELDS, *POSITION_COLUMNS)
        )
        return _get_latest_documents(documents) if len(batches) > 1 else documents

    def quarantine(self) -> DataFrame:
        """Return ``(request_id, line_no, body, reason)`` for each rejected line."""
        return (
            self.table.read()
            .filter(_is_kind(QUARANTINED))
            .select(*POSITION_COLUMNS, "body", "reason")
            .distinct()
        )

    def outcomes(self) -> DataFrame:
        """Return ``(request_id, line_no, outcome, id)``. The outcome is current, superseded or the rejection reason."""
        status = when(bool_or(_is_kind(DOCUMENT)), "current").otherwise("superseded")
        current = self.documents().select(
            *POSITION_COLUMNS, "id", lit(DOCUMENT).alias("kind")
        )
        return (
            self.table.read()
            .filter(~_is_kind(DOCUMENT))
            .select(*POSITION_COLUMNS, "id", "kind", "reason")
            .unionByName(current, allowMissingColumns=True)
            .groupBy(*POSITION_COLUMNS, "id", "reason")
            .agg(status.alias("standing"))
            .select(
                *POSITION_COLUMNS, coalesce("reason", "standing").alias("outcome"), "id"
            )
        )
