"""Export, send, validate and load bulk requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from docloom.operators.bulk import (
    ACCEPTED,
    NON_DOCUMENT_VERDICTS,
    POSITION_COLUMNS,
    validate_lines,
    pair_actions,
    build_request_report,
    count_unknown_fields,
)
from docloom.operators.films import build_pending_documents, loadable_documents
from docloom.operators.sizing import repartition_small_input
from docloom.scratch import scratch_folder
from docloom.sinks.bulk_files import BulkExport
from docloom.sinks.bulk_target import BulkTarget
from docloom.sinks.releases import Releases, publish
from docloom.sinks.search_server import (
    HttpTransport,
    SearchServer,
    deliver,
    store_requests,
)
from docloom.sources.catalog import read_checked_catalog
from docloom.sources.tables import read_table

__all__ = [
    "bulk_action_pairs",
    "bulk_export",
    "bulk_load",
    "bulk_request_report",
    "bulk_validate",
    "search_server_delivery",
    "unknown_field_census",
]


def bulk_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog as bulk request files and return the action/document line pairs read back from them."""
    export = BulkExport(spark, out_dir or scratch_folder(spark, "export"))
    export.write(build_pending_documents(read_checked_catalog(spark, data_dir)))
    return export.read()


def search_server_delivery(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Create the index on the server at ``url``, send the catalog, and return one delivery receipt per document.

    The ``outcome`` column is ``stored`` or ``refused``. Without a ``url`` it is ``unsent``, and the index definition
    and all request bodies are written to ``out_dir`` instead.
    """
    documents = loadable_documents(read_checked_catalog(spark, data_dir))
    if url is None:
        with Releases(
            spark, out_dir or scratch_folder(spark, "requests")
        ).new() as release_dir:
            receipts = store_requests(documents, release_dir)
    else:
        server = SearchServer(HttpTransport(url))
        server.create_index()
        receipts = deliver(documents, server)
    outcome = (
        when(col("status").isNull(), "unsent")
        .when(col("error").isNull(), "stored")
        .otherwise("refused")
    )
    return receipts.withColumn("outcome", outcome)


def bulk_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load raw bulk lines into the strict-schema target and return its documents with their source lines."""
    target = BulkTarget(spark, target_dir or scratch_folder(spark, "bulk-target"))
    target.load(read_table(spark, data_dir, "bulk_lines"))
    return target.documents()


def bulk_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each line's validation verdict and write the lines partitioned by outcome: accepted, rejected, skipped."""
    verdict = col("verdict")
    outcome = (
        when(verdict == ACCEPTED, ACCEPTED)
        .when(verdict.isin(*NON_DOCUMENT_VERDICTS), "skipped")
        .otherwise("rejected")
    )
    validated = validate_lines(
        repartition_small_input(read_table(spark, data_dir, "bulk_lines"))
    )
    lines = validated.select(
        *POSITION_COLUMNS, "body", "verdict", outcome.alias("outcome")
    )
    return publish(lines, out_dir or scratch_folder(spark, "lines"), "outcome").select(
        *POSITION_COLUMNS, "verdict"
    )


def bulk_action_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document line with the index and id from its action line, and report pairing errors."""
    return pair_actions(read_table(spark, data_dir, "bulk_lines"))


def bulk_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request would fully succeed and which earlier request it duplicates, if any."""
    return build_request_report(read_table(spark, data_dir, "bulk_lines"))


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming fields that are missing from the strict schema, to guide schema evolution."""
    return count_unknown_fields(read_table(spark, data_dir, "bulk_lines"))
