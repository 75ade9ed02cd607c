"""Detect documents that changed after a cursor.

A document's change time is the latest timestamp of its root row and its members, so it is after the cursor if and
only if one of those timestamps is. The cursor predicate is therefore pushed down to each table scan, and only the
documents affected by the matching rows are built.
"""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, unix_micros, when

from docloom.cursor import MIN_CURSOR, INITIAL_CURSOR, Cursor
from docloom.operators.joins import KeyFilter, lookup_join, build_pushdown_filter
from docloom.operators.nesting import (
    CHANGE_TIME,
    Branch,
    NestingSpec,
    Tables,
    build_nested_documents,
)
from docloom.operators.sizing import (
    broadcast_if_small,
    fits_broadcast,
    with_reliable_size,
)
from docloom.scratch import materialize
from docloom.session import run_concurrently


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _select_timestamps(
    spec: NestingSpec, tables: Tables, entity: str, key: str, cursor: Cursor
) -> DataFrame:
    return (
        tables[entity]
        .filter(cursor.may_precede(spec.stamp))
        .select(
            lit(entity).alias("entity"),
            col(key).alias("member_id"),
            col(spec.stamp).alias("stamp"),
        )
    )


def get_changed_rows(spec: NestingSpec, tables: Tables, cursor: Cursor) -> DataFrame:
    """Return ``(entity, member_id, stamp)`` for the root and member rows that changed after ``cursor``."""
    keys = {spec.root_table: spec.key} | {
        b.member_table: b.member_key for b in spec.branches
    }
    return _union(
        _select_timestamps(spec, tables, entity, key, cursor)
        for entity, key in keys.items()
    )


def _filter_unchanged_root_links(
    spec: NestingSpec, tables: Tables, cursor: Cursor, links: DataFrame
) -> DataFrame:
    """Filter ``links`` to roots whose own row has not changed after ``cursor``.

    The result may be a superset. Filtering is skipped if most roots are unchanged.
    """
    roots = tables[spec.root_table]
    unchanged = roots.filter(~cursor.precedes(spec.stamp, spec.key).eqNullSafe(True))
    if 2 * unchanged.count() > roots.count():
        return links
    keys = materialize(
        unchanged.select(col(spec.key).alias("root_id")), "unchanged-roots"
    )
    if fits_broadcast(keys):
        return lookup_join(links, keys, "root_id", "left_semi")
    return (
        key_filter.matching(links, "root_id")
        if (key_filter := KeyFilter.of(keys))
        else links
    )


def map_changes_to_roots(
    spec: NestingSpec, tables: Tables, cursor: Cursor, every_cause: bool = True
) -> DataFrame:
    """Return each row of ``get_changed_rows`` once per link to a ``root_id``. A root row maps to itself.

    Links are not deduplicated or validated, so they may repeat or reference a missing root. If ``every_cause`` is
    false, links are only guaranteed to be included for roots that exist and whose own row is unchanged.
    """

    def map_branch_changes(branch: Branch) -> DataFrame:
        members = _select_timestamps(
            spec, tables, branch.member_table, branch.member_key, cursor
        )
        links = branch.links(tables)
        if cursor.is_under_way:
            members = materialize(members, "changed-members")
            links = branch.links_to(tables, members)
            if not every_cause and not fits_broadcast(members):
                links = _filter_unchanged_root_links(spec, tables, cursor, links)
        return lookup_join(links.drop("role"), members, "member_id")

    roots = _select_timestamps(spec, tables, spec.root_table, spec.key, cursor)
    branch_changes = run_concurrently(
        roots.sparkSession,
        *(partial(map_branch_changes, branch) for branch in spec.branches),
    )
    return _union([roots.withColumn("root_id", col("member_id")), *branch_changes])


def _get_linked_change_times(
    spec: NestingSpec, tables: Tables, cursor: Cursor, every_cause: bool = True
) -> DataFrame:
    changed = map_changes_to_roots(spec, tables, cursor, every_cause)
    times = changed.groupBy(col("root_id").alias(spec.key)).agg(
        F.max("stamp").alias(CHANGE_TIME)
    )
    return times.filter(cursor.precedes(CHANGE_TIME, spec.key))


def change_times(
    spec: NestingSpec, tables: Tables, cursor: Cursor = INITIAL_CURSOR
) -> DataFrame:
    """Return the key and ``last_update_at`` of each document changed after ``cursor``, without building it."""
    roots = tables[spec.root_table].select(spec.key)
    times = _get_linked_change_times(spec, tables, cursor)
    if cursor.is_under_way:
        times = materialize(times, "change-times")
        roots = roots.filter(build_pushdown_filter(spec.key, times.select(spec.key)))
        times = broadcast_if_small(times)
    return roots.join(times, spec.key)


def due_keys(
    spec: NestingSpec, tables: Tables, cursor: Cursor, limit: int | None = None
) -> DataFrame | None:
    """Materialize the keys of documents changed after ``cursor``, keeping the ``limit`` oldest changes if set.

    Returns None for a full load, where building everything is cheaper than filtering by key. If no member has
    changed, the link tables are not read, so an idle poll is cheap.
    """
    if limit is not None:
        pending = (
            change_times(spec, tables, cursor)
            .orderBy(CHANGE_TIME, spec.key)
            .limit(limit)
        )
    elif cursor.is_under_way:
        pending = _get_linked_change_times(spec, tables, cursor, every_cause=False)
    else:
        return None
    return materialize(pending.select(spec.key), "due-keys")


def build_changed_documents(
    spec: NestingSpec, tables: Tables, cursor: Cursor, keys: DataFrame | None
) -> DataFrame:
    """Build complete documents for ``keys``, the result of ``due_keys`` for ``cursor``."""
    documents = build_nested_documents(spec, tables, keys)
    return (
        documents.filter(cursor.precedes(CHANGE_TIME, spec.key))
        if keys is None
        else documents
    )


def extract_changed_subset(spec: NestingSpec, tables: Tables, cursor: Cursor) -> Tables:
    """Materialize the subset of each table needed to build the documents changed after ``cursor``.

    Intended for sources that support key lookups. Queries the changed rows, the roots they affect, and the links
    and members of those roots. Falls back to copying the whole table when there are too many keys to push down.
    """
    is_changed = cursor.may_precede(spec.stamp)
    roots = tables[spec.root_table]
    pending_keys = roots.filter(is_changed).select(spec.key)
    for branch in spec.branches:
        changed = (
            tables[branch.member_table].filter(is_changed).select(branch.member_key)
        )
        links = tables[branch.link_table].filter(
            build_pushdown_filter(branch.member_ref, changed)
        )
        pending_keys = pending_keys.union(links.select(branch.root_ref))
    pending_keys = materialize(pending_keys, "due-keys")

    def extract_by_keys(table: str, column: str, keys: DataFrame) -> DataFrame:
        return materialize(
            tables[table].filter(build_pushdown_filter(column, keys)), table
        )

    subset = {spec.root_table: extract_by_keys(spec.root_table, spec.key, pending_keys)}
    for branch in spec.branches:
        links = subset[branch.link_table] = extract_by_keys(
            branch.link_table, branch.root_ref, pending_keys
        )
        subset[branch.member_table] = extract_by_keys(
            branch.member_table, branch.member_key, links.select(branch.member_ref)
        )
    return subset


def get_latest_source_changes(spec: NestingSpec, tables: Tables) -> DataFrame:
    """Return each root key with the latest ``(stamp, id)`` per source table, breaking ties by smallest id."""
    entities = [spec.root_table, *(branch.member_table for branch in spec.branches)]
    row = struct("stamp", col("member_id").alias("id"))
    latest_first = struct(-unix_micros("stamp"), "member_id")
    latest_changes = (
        map_changes_to_roots(spec, tables, MIN_CURSOR)
        .groupBy(col("root_id").alias(spec.key))
        .agg(
            *(
                min_by(row, when(col("entity") == name, latest_first)).alias(name)
                for name in entities
            )
        )
    )
    return (
        tables[spec.root_table].select(spec.key).join(latest_changes, spec.key, "left")
    )


def compute_fanout(spec: NestingSpec, tables: Tables, cursor: Cursor) -> DataFrame:
    """Return ``(entity, member_id, stamp, n_documents, n_only_cause)`` for each member changed after ``cursor``.

    ``n_only_cause`` counts the documents that are pending solely because of this change.
    """
    cause_columns = ["entity", "member_id", "stamp"]
    causes = with_reliable_size(
        map_changes_to_roots(spec, tables, cursor).distinct(), "causes"
    )
    roots = tables[spec.root_table].select(col(spec.key).alias("root_id"))
    causes = lookup_join(causes, roots, "root_id", "left_semi")
    sole_causes = (
        causes.groupBy("root_id")
        .agg(count("*").alias("n_causes"), F.min(struct(*cause_columns)).alias("cause"))
        .filter(col("n_causes") == 1)
        .select("cause.*")
    )

    def with_counters(df: DataFrame, linked: int, sole: int) -> DataFrame:
        return df.select(
            *cause_columns, lit(linked).alias("linked"), lit(sole).alias("sole")
        )

    all_changes = get_changed_rows(spec, tables, cursor)
    return (
        _union(
            [
                with_counters(all_changes, 0, 0),
                with_counters(causes, 1, 0),
                with_counters(sole_causes, 0, 1),
            ]
        )
        .filter(col("entity") != spec.root_table)
        .groupBy(*cause_columns)
        .agg(F.sum("linked").alias("n_documents"), F.sum("sole").alias("n_only_cause"))
    )
