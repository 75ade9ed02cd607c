"""Change detection for documents, against earlier versions in a load log and against the current source data.

A load log has one entry for each time a document was loaded, with ``entry_id`` in load order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    max_by,
    min_by,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from docloom.functions.json_values import to_json_with_nulls
from docloom.model import CONTENT_FIELDS, NUMERIC_FIELDS, is_array_field
from docloom.operators.ordered import OrderedRows, next_row, previous_row, sum_before
from docloom.operators.ranking import latest_per_key


def current_entries(log: DataFrame, *extras: Column) -> DataFrame:
    """Return the full latest entry for each film, plus any ``extras`` aggregated over all of its entries."""
    return latest_per_key(log, ["id"], "entry_id", *extras)


def fingerprint() -> Column:
    """Build a struct of per-field digests for comparing documents field by field, ignoring array order.

    It is shuffled instead of the full document, which can be thousands of times larger.
    """

    def digest_field(field: str) -> Column:
        if field in NUMERIC_FIELDS:
            return col(field)
        text = (
            to_json_with_nulls(sort_array(field))
            if is_array_field(field)
            else col(field)
        )
        return unhex(sha2(text, 256))

    return struct(*(digest_field(field).alias(field) for field in CONTENT_FIELDS))


def content_digest() -> Column:
    """Build a digest struct for whole-document equality checks. It is much smaller than a fingerprint."""
    text_json = to_json_with_nulls(
        struct(*(field for field in CONTENT_FIELDS if field not in NUMERIC_FIELDS))
    )
    # Adding zero normalizes -0.0 to 0.0, since the two are equal.
    numeric_cols = ((col(field) + 0).alias(field) for field in NUMERIC_FIELDS)
    return struct(unhex(sha2(text_json, 256)).alias("texts"), *numeric_cols)


def differing_fields(left: Column, right: Column) -> Column:
    """Return the sorted names of the fields that differ between two fingerprints."""
    names = (
        when(~left[field].eqNullSafe(right[field]), field)
        for field in sorted(CONTENT_FIELDS)
    )
    return array_compact(array(*names))


def _empty_field_array() -> Column:
    return array().cast("array<string>")


def compare_documents(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return ``(id, status, differing_fields, stored, expected)`` for each film that differs between the inputs.

    ``status`` is missing, orphan or stale. ``stored`` and ``expected`` are structs of each side's fingerprint and
    non-content columns.
    """

    def fingerprint_documents(documents: DataFrame, alias: str) -> DataFrame:
        metadata_cols = [
            column
            for column in documents.columns
            if column not in ("id", *CONTENT_FIELDS)
        ]
        return documents.select(
            "id",
            struct(fingerprint().alias("fingerprint"), *metadata_cols).alias(alias),
        )

    old = col("stored.fingerprint")
    new = col("expected.fingerprint")
    status = (
        when(old.isNull(), "missing")
        .when(new.isNull(), "orphan")
        .when(old != new, "stale")
    )
    changed_fields = when(old != new, differing_fields(old, new)).otherwise(
        _empty_field_array()
    )
    return (
        fingerprint_documents(stored, "stored")
        .join(fingerprint_documents(expected, "expected"), "id", "full")
        .select(
            "id",
            status.alias("status"),
            changed_fields.alias("differing_fields"),
            "stored",
            "expected",
        )
        .filter(col("status").isNotNull())
    )


def _order_entries(log: DataFrame) -> OrderedRows:
    entries = log.select(
        "id", "entry_id", "batch_id", "loaded_at", fingerprint().alias("fingerprint")
    )
    return OrderedRows.of(entries, ["entry_id"], keys=["id"])


def build_version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with the validity interval and changed fields of each film version.

    Consecutive entries with identical content are collapsed into one version.
    """
    old = col("before.fingerprint")
    new = col("fingerprint")
    entries = (
        _order_entries(log)
        .scan(before=previous_row("fingerprint"), after=next_row("loaded_at"))
        .with_columns(
            starts=(~old.eqNullSafe(new)).cast("int"),
            changed_fields=when(old.isNull(), _empty_field_array()).otherwise(
                differing_fields(old, new)
            ),
        )
        .scan(n_started=sum_before(col("starts")))
        .rows
    )
    return entries.groupBy(
        "id", (col("n_started") + col("starts")).cast("int").alias("version_no")
    ).agg(
        F.min("entry_id").alias("first_entry_id"),
        count("*").alias("n_entries"),
        min_by("loaded_at", "entry_id").alias("valid_from"),
        max_by("after.loaded_at", "entry_id").alias("valid_to"),
        min_by("changed_fields", "entry_id").alias("changed_fields"),
    )


def compute_load_efficiency(log: DataFrame) -> DataFrame:
    """Count the new, changed, redundant and still-current entries in each load batch."""
    old = col("before.fingerprint")
    new = col("fingerprint")
    entries = (
        _order_entries(log)
        .scan(before=previous_row("fingerprint"), after=next_row("entry_id"))
        .rows
    )
    return entries.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        count("*").alias("n_entries"),
        count_if(old.isNull()).alias("n_new"),
        count_if(old != new).alias("n_changed"),
        count_if(old == new).alias("n_redundant"),
        count_if(col("after").isNull()).alias("n_current"),
    )
