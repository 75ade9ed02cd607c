"""Clean up and audit ``loaded_movies``, an append-only target where every update created a duplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from docloom.model import DOCUMENT_FIELDS
from docloom.operators.films import loadable_documents
from docloom.operators.patching import patch_names, get_person_renames
from docloom.operators.versions import (
    compare_documents,
    current_entries,
    compute_load_efficiency,
    build_version_history,
)
from docloom.scratch import materialize, scratch_folder
from docloom.sinks.batches import BATCH_NO
from docloom.sinks.releases import publish
from docloom.sinks.target import DocumentTarget
from docloom.sources.catalog import read_catalog
from docloom.sources.tables import read_table

__all__ = [
    "compact_loaded_movies",
    "document_history",
    "load_batch_audit",
    "patch_person_names",
    "reconcile_target",
]


def compact_loaded_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the load log and write each film's latest document, with its load metadata and entry count."""
    latest_entries = current_entries(
        read_table(spark, data_dir, "loaded_movies"), count("*").alias("n_entries")
    )
    compacted = latest_entries.select(
        *DOCUMENT_FIELDS, "entry_id", "batch_id", "loaded_at", "n_entries"
    )
    return publish(compacted, out_dir or scratch_folder(spark, "compacted"))


def document_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each film's version history, with validity intervals and changed fields."""
    history = build_version_history(read_table(spark, data_dir, "loaded_movies"))
    return publish(history, out_dir or scratch_folder(spark, "history"))


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and redundantly reloaded documents in each load batch."""
    return compute_load_efficiency(read_table(spark, data_dir, "loaded_movies"))


def reconcile_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the target against a full reload, field by field, and return the documents to insert, update or delete."""
    target_documents = current_entries(read_table(spark, data_dir, "loaded_movies"))
    differences = compare_documents(
        target_documents, loadable_documents(read_catalog(spark, data_dir))
    )
    return differences.select("id", "status", "differing_fields", "stored.entry_id")


def patch_person_names(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply person name changes to the stored documents and return the patched lists.

    A new target is first bootstrapped from the documents in ``loaded_movies``.
    """
    target = DocumentTarget(spark, target_dir or scratch_folder(spark, "patched"))
    target.adopt(read_table(spark, data_dir, "loaded_movies"))
    renames = get_person_renames(read_table(spark, data_dir, "catalog_edits"))
    patched = materialize(
        patch_names(target.documents().drop(BATCH_NO), renames), "patched"
    )
    target.store(patched.drop("n_patched"))
    return patched.select(
        "id", "actors", "writers", "actors_names", "writers_names", "n_patched"
    )
