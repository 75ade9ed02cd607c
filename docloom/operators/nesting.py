"""Denormalize many-to-many relations into one nested document per root row.

A ``NestingSpec`` names the tables and columns, so the same code works for any schema of that shape. Each branch is
aggregated separately and then joined to the root: a film with g genres and p people costs g + p rows, not g * p.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from docloom.model import member_sorted_table_name
from docloom.operators.joins import (
    KeyFilter,
    build_key_predicate,
    build_hot_key_condition,
    collect_keys_if_small,
    lookup_join,
    bloom_prefilter,
    build_pushdown_filter,
)
from docloom.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    with_reliable_size,
    partition_count_for_size,
)
from docloom.scratch import materialize
from docloom.session import run_concurrently

Tables = Mapping[str, DataFrame]

CHANGE_TIME = "last_update_at"

# If more than about this fraction of the documents is requested, prefiltering their links costs more than it saves.
SELECTIVE_SHARE = 0.25

# On-disk source bytes per task. Aggregating, joining and writing them takes about 15 times as much memory.
PORTION_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class ListField:
    """A document list field holding the distinct names of linked members, or their ``(id, name)`` objects.

    With a ``role``, it includes only links with that exact role and is null if there are none. Without one, it
    includes all links, and a root with no links gets the same value as one linked to an unknown member.
    """

    name: str
    role: str | None = None
    objects: bool = False


@dataclass(frozen=True)
class Branch:
    """A link table, the member table it references, and the list fields built from them."""

    link_table: str
    root_ref: str
    member_ref: str
    member_table: str
    member_key: str
    member_name: str
    lists: tuple[ListField, ...]
    role: str | None = None

    def links(self, tables: Tables) -> DataFrame:
        """Return ``(root_id, member_id, role)`` for every link with a non-null root key."""
        role = col(self.role) if self.role else lit(None).cast("string")
        links = tables[self.link_table].filter(col(self.root_ref).isNotNull())
        return links.select(
            col(self.root_ref).alias("root_id"),
            col(self.member_ref).alias("member_id"),
            role.alias("role"),
        )

    def links_to(self, tables: Tables, members: DataFrame) -> DataFrame:
        """Return a superset of the ``links`` whose ``member_id`` is in ``members``.

        Reads the member-sorted copy of the link table if there is one.
        """
        source = tables.get(
            member_sorted_table_name(self.link_table), tables[self.link_table]
        )
        links = self.links({self.link_table: source}).filter(
            build_pushdown_filter("member_id", members.select("member_id"))
        )
        return bloom_prefilter(links, members, "member_id")


@dataclass(frozen=True)
class NestingSpec:
    """Specification for building nested documents. ``columns`` maps document fields to root table columns.

    ``fields`` sets the output column order. ``stamp`` names the last-modified timestamp column in the root
    and member tables, if they have one.
    """

    root_table: str
    key: str
    columns: Mapping[str, str]
    branches: tuple[Branch, ...]
    fields: tuple[str, ...]
    stamp: str | None = None


def distinct_names(names: Column) -> Column:
    """Deduplicate an array of names and sort it by code point, nulls last."""
    return array_sort(array_distinct(names))


def _member_struct(branch: Branch) -> Column:
    """Build a member struct that sorts by id, unknown members last. It is null if no list includes the link's role."""
    roles = {field.role for field in branch.lists}
    is_known = col("is_known")
    member = struct(
        is_known.isNull(), when(is_known, col("member_id")).alias("id"), "name", "role"
    )
    return member if None in roles else when(col("role").isin(sorted(roles)), member)


def _build_list_column(field: ListField, members: Column) -> Column:
    if field.role is not None:
        members = F.filter(members, lambda member: member["role"] == field.role)
    if not field.objects:
        return distinct_names(members["name"])
    objects = arrays_zip(members["id"].alias("id"), members["name"].alias("name"))
    return objects if field.role is not None else array_distinct(objects)


def _list_or_default(field: ListField) -> Column:
    """Return the list column, or its default value for documents with no matching links."""
    non_empty_list = when(size(field.name) > 0, col(field.name))
    if field.role is not None:
        return non_empty_list
    placeholder = (
        struct(lit(None).alias("id"), lit(None).alias("name"))
        if field.objects
        else lit(None)
    )
    return non_empty_list.otherwise(array(placeholder))


def _branch_timestamp_name(branch: Branch) -> str:
    return f"_{branch.link_table}_{branch.member_ref}_stamp"


def _repartition_by_root(
    joined: DataFrame, links: DataFrame, n_partitions: int
) -> DataFrame:
    """Repartition the ``(root_id, member, stamp)`` rows derived from ``links`` by root key.

    Pre-aggregating everything would sort every link, with little benefit when each task holds few links per root.
    So only hot keys are pre-aggregated, down to the distinct members that appear in their documents.
    """
    if (is_hot := build_hot_key_condition(links, n_partitions, "root_id")) is not None:
        pre_aggregated = (
            joined.filter(is_hot).groupBy("root_id", "member").agg(F.max("stamp"))
        )
        joined = joined.filter(~is_hot).union(pre_aggregated)
    return joined.repartition(n_partitions, "root_id")


def _aggregate_branch(
    spec: NestingSpec,
    branch: Branch,
    tables: Tables,
    root_keys: DataFrame | None,
    n_partitions: int | None,
) -> DataFrame:
    members = tables[branch.member_table].select(
        col(branch.member_key).alias("member_id"),
        lit(True).alias("is_known"),
        col(branch.member_name).alias("name"),
        *([spec.stamp] if spec.stamp else []),
    )
    links = branch.links(tables)
    if root_keys is not None:
        links = lookup_join(links, root_keys.toDF("root_id"), "root_id", "left_semi")
        if not fits_broadcast(members):
            links = with_reliable_size(links, "links")
    joined = lookup_join(
        links, members, "member_id", "left", least_partitions=n_partitions or 1
    ).select(
        "root_id",
        _member_struct(branch).alias("member"),
        (col(spec.stamp) if spec.stamp else lit(None).cast("timestamp")).alias("stamp"),
    )
    if n_partitions:
        joined = _repartition_by_root(joined, links, n_partitions)
    return (
        joined.groupBy(col("root_id").alias(spec.key))
        .agg(
            sort_array(collect_set("member")).alias("_members"),
            F.max("stamp").alias(_branch_timestamp_name(branch)),
        )
        .withColumns(
            {
                field.name: _build_list_column(field, col("_members"))
                for field in branch.lists
            }
        )
        .drop("_members")
    )


def _prune_branch_tables(branch: Branch, tables: Tables, keys: list) -> Tables:
    """Prune a branch's tables to the rows needed for a small list of root keys, using pushdown filters."""
    links = materialize(
        tables[branch.link_table].filter(build_key_predicate(branch.root_ref, keys)),
        "links",
    )
    members = tables[branch.member_table].filter(
        build_pushdown_filter(branch.member_key, links.select(branch.member_ref))
    )
    return {branch.link_table: links, branch.member_table: members}


def _estimate_partition_count(
    spec: NestingSpec, tables: Tables, share: float
) -> int | None:
    """Estimate the number of partitions needed to build a fraction ``share`` of the documents.

    Leaves headroom for a selected subset to have several times the average number of links.
    """
    table_names = [
        spec.root_table,
        *(name for b in spec.branches for name in (b.link_table, b.member_table)),
    ]
    return partition_count_for_size(
        [tables[name] for name in table_names],
        PORTION_BYTES * max(SELECTIVE_SHARE / share, 1),
    )


def build_nested_documents(
    spec: NestingSpec, tables: Tables, root_keys: DataFrame | None = None
) -> DataFrame:
    """Build one document per root row, with ``last_update_at`` if the tables have last-modified timestamps.

    ``root_keys`` is a single-column DataFrame of distinct root keys. If given, only those documents are built,
    each in full. Names are sorted by code point and objects by id. A link to an unknown member produces a null
    name and the object ``(null, null)``, both of which sort last.
    """
    documents = tables[spec.root_table]
    sources = [tables] * len(spec.branches)
    if root_keys is None:
        n_partitions = _estimate_partition_count(spec, tables, share=1)
    elif (keys := collect_keys_if_small(root_keys)) is not None:
        documents = documents.filter(build_key_predicate(spec.key, keys))
        root_keys = None
        n_partitions = None
        sources = run_concurrently(
            documents.sparkSession,
            *(partial(_prune_branch_tables, b, tables, keys) for b in spec.branches),
        )
    else:
        share = max(estimate_size_bytes(root_keys), 1) / max(
            estimate_size_bytes(documents.select(spec.key)), 1
        )
        is_selective = share < SELECTIVE_SHARE
        n_partitions = _estimate_partition_count(spec, tables, share)
        if key_filter := KeyFilter.of(root_keys):
            # The Bloom filter's few false positive links are aggregated too, then dropped by the join to documents.
            documents = key_filter.matching(documents, spec.key)
            links = (
                {b.link_table: key_filter.matching(tables[b.link_table], b.root_ref)}
                for b in spec.branches
            )
            sources = [{**tables, **branch_links} for branch_links in links]
        documents = lookup_join(
            documents, root_keys.toDF(spec.key), spec.key, "left_semi"
        )
        root_keys = root_keys if is_selective and not key_filter else None
    if n_partitions:
        documents = documents.repartition(n_partitions, spec.key)
    field_exprs = {field: col(column) for field, column in spec.columns.items()}
    for branch, source in zip(spec.branches, sources, strict=True):
        aggregated = _aggregate_branch(spec, branch, source, root_keys, n_partitions)
        # Force a sort-merge join: the planner estimates each array at a few bytes and might otherwise broadcast them.
        documents = documents.join(aggregated.hint("merge"), spec.key, "left")
        field_exprs.update(
            {field.name: _list_or_default(field) for field in branch.lists}
        )
    output_cols = [field_exprs[field].alias(field) for field in spec.fields]
    if spec.stamp:
        timestamp_cols = [spec.stamp, *map(_branch_timestamp_name, spec.branches)]
        output_cols.append(array_max(array(*timestamp_cols)).alias(CHANGE_TIME))
    return documents.select(*output_cols)
