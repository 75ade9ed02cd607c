"""Merge row-level edits into the catalog, find the affected films, and analyze edit timestamps."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from docloom.functions.times import micros_between
from docloom.operators.films import FILMS
from docloom.operators.joins import lookup_join, bloom_prefilter, anti_join_keys
from docloom.operators.ordered import OrderedRows, max_before, sum_before
from docloom.operators.ranking import latest_per_key
from docloom.operators.sizing import with_reliable_size
from docloom.scratch import materialize
from docloom.sources.catalog import LINK_TABLES, Catalog

# Maps each table's columns to the corresponding columns in the edit schema.
EDIT_COLUMNS: Mapping[str, Mapping[str, str]] = {
    "film_work": {
        "id": "id",
        "title": "name",
        "description": "description",
        "rating": "rating",
        "updated_at": "updated_at",
    },
    "genre": {"id": "id", "name": "name", "updated_at": "updated_at"},
    "person": {"id": "id", "full_name": "name", "updated_at": "updated_at"},
    "genre_film_work": {"film_work_id": "id", "genre_id": "linked_id"},
    "person_film_work": {
        "film_work_id": "id",
        "person_id": "linked_id",
        "role": "role",
    },
}

# Key columns identify an edit's target row (each table uses only those it has); value columns hold the new values.
ROW_KEY_COLUMNS = ("id", "linked_id", "role")
VALUES = ("name", "description", "rating", "updated_at")


def is_delete() -> Column:
    return col("op") == "delete"


def commit_lag() -> Column:
    """Return the microseconds from an edit's ``updated_at`` to its commit, or null if ``updated_at`` is null."""
    return micros_between("updated_at", "committed_at")


def net_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each row key, as determined by ``edit_id``."""

    def null_if_unused(key_column: str) -> Column:
        tables_with_key = [
            table
            for table, columns in EDIT_COLUMNS.items()
            if key_column in columns.values()
        ]
        return when(col("entity").isin(tables_with_key), col(key_column)).alias(
            key_column
        )

    supported_edits = edits.filter(col("entity").isin(*EDIT_COLUMNS))
    keyed_edits = supported_edits.select(
        "entity", *map(null_if_unused, ROW_KEY_COLUMNS), "edit_id", "op", *VALUES
    )
    return latest_per_key(keyed_edits, ["entity", *ROW_KEY_COLUMNS], "edit_id")


def _merge_table(target: DataFrame, table: str, latest_edits: DataFrame) -> DataFrame:
    columns = EDIT_COLUMNS[table]
    changes = latest_edits.filter(col("entity") == table).select(
        *(col(edit_column).alias(column) for column, edit_column in columns.items()),
        "op",
    )
    # Struct comparison is null-safe, which is required to match links with a null role.
    row_key = struct(
        *(
            column
            for column, edit_column in columns.items()
            if edit_column in ROW_KEY_COLUMNS
        )
    ).alias("_address")
    unchanged = anti_join_keys(target.select("*", row_key), changes.select(row_key))
    return unchanged.select(*columns).unionByName(
        changes.filter(~is_delete()).select(*columns)
    )


def apply_edits(catalog: Catalog, edits: DataFrame) -> Catalog:
    """Merge ``edits`` into the catalog, tolerating duplicate and out-of-order edits. Deletes do not cascade."""
    latest_edits = materialize(net_edits(edits), "net-edits")
    return Catalog(
        **{
            table: _merge_table(df, table, latest_edits)
            for table, df in catalog.tables().items()
        }
    )


def to_edit_schema(catalog: Catalog) -> DataFrame:
    """Union all five tables into one DataFrame using the edit schema's column names."""
    dfs = [
        df.select(
            lit(table).alias("entity"),
            *(
                col(column).alias(edit_column)
                for column, edit_column in EDIT_COLUMNS[table].items()
            ),
        )
        for table, df in catalog.tables().items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.select("entity", *ROW_KEY_COLUMNS, *VALUES)


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns together with their null flags, because Spark's hash skips nulls."""
    return xxhash64(*map(isnull, columns), *columns)


def _filter_changed_keys(snapshots: DataFrame, is_old: Column) -> DataFrame:
    """Keep all rows for keys that differ between the two snapshots, plus a few false positives.

    Only 128 bits are shuffled for each of the other rows: a key hash and a full-row hash.
    """
    snapshots = snapshots.withColumn(
        "_place", _null_safe_hash("entity", *ROW_KEY_COLUMNS)
    )
    versions = snapshots.groupBy(
        "_place", _null_safe_hash(*VALUES, *ROW_KEY_COLUMNS, "entity")
    )
    presence_masks = versions.agg(bit_or(when(is_old, 1).otherwise(2)).alias("sides"))
    changed_keys = materialize(
        presence_masks.filter(bit_count("sides") == 1).select("_place").distinct(),
        "changed-addresses",
    )
    return bloom_prefilter(snapshots, changed_keys, "_place").drop("_place")


def diff_snapshots(old: Catalog, new: Catalog) -> DataFrame:
    """Return the edits that transform ``old`` into ``new``, with the ``changed_columns`` of each update.

    Links are compared by presence only. Hashes identify the changed keys, and only their rows are shuffled and
    compared. Each step aggregates both snapshots together, which deduplicates links before the shuffle.
    """
    values = struct(*VALUES)
    before, after = col("before"), col("after")
    snapshots = to_edit_schema(old).withColumn("before", values)
    snapshots = snapshots.unionByName(
        to_edit_schema(new).withColumn("after", values), allowMissingColumns=True
    )
    snapshots = _filter_changed_keys(snapshots, before.isNotNull())
    compared = snapshots.groupBy("entity", *ROW_KEY_COLUMNS).agg(
        F.max(before).alias("before"), F.max(after).alias("after")
    )
    op = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before != after, "update")
    )
    changed = (
        when((op == "update") & ~before[name].eqNullSafe(after[name]), name)
        for name in sorted(VALUES)
    )
    return compared.filter(op.isNotNull()).select(
        "entity",
        *ROW_KEY_COLUMNS,
        op.alias("op"),
        "after.*",
        array_compact(array(*changed)).alias("changed_columns"),
    )


def touched_films(edited_rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Map edited rows to the films they affect.

    ``edited_rows`` must have one row per ``(entity, id)``, so that repeated edits to a person do not each fan out
    across their films. Each row is returned once per affected film, with the film as ``id`` and an ``is_direct``
    flag that is false if the film was reached through a link. Other columns are preserved.
    """
    direct = edited_rows.filter(col("entity").isin(FILMS.root_table, *LINK_TABLES))
    affected = direct.withColumn("is_direct", lit(True))
    for branch in FILMS.branches:
        members = edited_rows.filter(
            col("entity") == branch.member_table
        ).withColumnRenamed("id", "member_id")
        members = with_reliable_size(members, "edited-members")
        links = branch.links_to(catalog.tables_and_copies(), members).select(
            col("root_id").alias("id"), "member_id"
        )
        linked = lookup_join(links, members, "member_id").distinct()
        affected = affected.unionByName(
            linked.drop("member_id").withColumn("is_direct", lit(False))
        )
    return affected


def compute_lag_percentile(edits: DataFrame, percentile: int) -> int:
    """Return the largest per-entity ``commit_lag`` percentile, clamped to at least 0. Null lags are ignored."""
    lags = (
        edits.select("edit_id", "entity", commit_lag().alias("lag"))
        .dropna(subset="lag")
        .distinct()
    )
    counts = OrderedRows.of(
        lags.groupBy("entity", "lag").count(), ["lag"], keys=["entity"]
    )
    totals = with_reliable_size(
        counts.rows.groupBy("entity").agg(F.sum("count").alias("total")), "edit-totals"
    )
    ranked = lookup_join(
        counts.scan(n_less=sum_before(col("count"))).rows, totals, "entity"
    )
    max_lag = (
        ranked.filter(100 * col("n_less") < percentile * col("total"))
        .agg(F.max("lag"))
        .first()[0]
    )
    return max(max_lag or 0, 0)


def find_edits_missed_by_polling(edits: DataFrame) -> DataFrame:
    """Return edits that timestamp-based polling can miss, with the reason and the high-water mark at the time."""
    distinct_edits = edits.select(
        "edit_id", "entity", "id", "op", "updated_at"
    ).distinct()
    with_high_water = (
        OrderedRows.of(distinct_edits, ["edit_id"])
        .scan(high_water=max_before(col("updated_at")))
        .rows
    )
    reason = (
        when(col("entity").isin(*LINK_TABLES), "link")
        .when(is_delete(), "delete")
        .when(col("updated_at").isNull(), "undated")
        .when(col("updated_at") <= col("high_water"), "late")
    )
    lateness = when(col("reason") == "late", micros_between("updated_at", "high_water"))
    return (
        with_high_water.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            "edit_id",
            "entity",
            "id",
            "reason",
            "high_water",
            lateness.alias("behind_micros"),
        )
    )
