"""Extract, update and audit the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from docloom.operators.edits import (
    apply_edits,
    diff_snapshots,
    to_edit_schema,
    find_edits_missed_by_polling,
)
from docloom.operators.films import FILMS
from docloom.operators.integrity import find_link_violations
from docloom.scratch import scratch_folder
from docloom.sinks.releases import Releases, publish
from docloom.sources.catalog import Catalog, read_catalog, read_checked_catalog
from docloom.sources.database import Database
from docloom.sources.tables import read_table

__all__ = [
    "merge_source_edits",
    "missed_edits",
    "snapshot_change_capture",
    "source_extract",
    "source_integrity_audit",
]


def _publish_catalog(
    spark: SparkSession, catalog: Catalog, out_dir: str | None
) -> Catalog:
    with Releases(
        spark, out_dir or scratch_folder(spark, "catalog")
    ).new() as release_dir:
        return catalog.copy_to(release_dir)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    updated_at = (
        col("updated_at") if "updated_at" in df.columns else lit(None).cast("timestamp")
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .agg(
            lit(table_name).alias("table_name"),
            zeroifnull(F.sum("count")).alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            F.min(updated_at).alias("oldest_update"),
            F.max(updated_at).alias("newest_update"),
        )
    )


def source_extract(
    spark: SparkSession, source: str | Database, out_dir: str | None = None
) -> DataFrame:
    """Extract the five source tables from a directory or database into a typed snapshot and return their profiles.

    The snapshot is clustered by key, so a sync reads only the rows of the films it rebuilds. ``source_ready`` is
    true if the snapshot has at least one film. Raises ``SchemaError`` if a column is missing or has the wrong type.
    """
    catalog = (
        source.snapshot(spark)
        if isinstance(source, Database)
        else read_checked_catalog(spark, source)
    )
    with Releases(
        spark, out_dir or scratch_folder(spark, "catalog")
    ).new() as release_dir:
        snapshot = catalog.cluster_to(release_dir)
    profiles = reduce(
        DataFrame.unionByName,
        (_profile_table(name, df) for name, df in snapshot.tables().items()),
    )
    return profiles.withColumn("source_ready", lit(snapshot.has_films()))


def merge_source_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all edits into the five source tables, write the result, and return its rows in the edit schema."""
    merged_catalog = apply_edits(
        read_checked_catalog(spark, data_dir),
        read_table(spark, data_dir, "catalog_edits"),
    )
    return to_edit_schema(_publish_catalog(spark, merged_catalog, out_dir))


def snapshot_change_capture(
    spark: SparkSession,
    old_dir: str,
    new_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the inserts, updates and deletes between two snapshots, including those cursor-based polling misses.

    Without ``new_dir``, the new snapshot is written first by applying ``catalog_edits`` to the old one.
    """
    old_snapshot = read_checked_catalog(spark, old_dir)
    if new_dir is None:
        new_snapshot = _publish_catalog(
            spark,
            apply_edits(old_snapshot, read_table(spark, old_dir, "catalog_edits")),
            None,
        )
    else:
        new_snapshot = read_checked_catalog(spark, new_dir)
    return publish(
        diff_snapshots(old_snapshot, new_snapshot),
        out_dir or scratch_folder(spark, "changes"),
    )


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned film, genre or person links, duplicate links, and credits with roles not mapped to documents."""
    violations = find_link_violations(FILMS, read_catalog(spark, data_dir).tables())
    renamed = violations.withColumnsRenamed(
        {"root_id": "film_work_id", "member_id": "linked_id"}
    )
    return renamed.replace("unknown_root", "unknown_film", "problem")


def missed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the edits a timestamp cursor can miss: link edits, deletes, and edits with null or lagging timestamps."""
    return find_edits_missed_by_polling(read_table(spark, data_dir, "catalog_edits"))
