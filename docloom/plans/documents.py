"""Build nested documents and order them by change time. These queries do not persist their results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from docloom.cursor import MIN_CURSOR, INITIAL_CURSOR, Cursor
from docloom.functions.cursors import cursor_text, saved_time
from docloom.functions.times import timestamp_literal
from docloom.model import DOCUMENT_FIELDS, PAGE_SIZE
from docloom.operators.changes import (
    change_times,
    compute_fanout,
    get_latest_source_changes,
)
from docloom.operators.films import (
    FILMS,
    GENRES,
    PEOPLE,
    build_documents,
    build_pending_documents,
    build_member_documents,
)
from docloom.operators.nesting import (
    CHANGE_TIME,
    Branch,
    ListField,
    NestingSpec,
    build_nested_documents,
)
from docloom.operators.paging import (
    compute_backlog,
    pack_pages,
    find_skipped_by_time_cursor,
)
from docloom.sources.catalog import read_catalog
from docloom.sources.tables import read_table

__all__ = [
    "change_fanout",
    "cursor_backlog",
    "film_change_times",
    "film_documents",
    "genre_documents",
    "next_changed_page",
    "order_documents",
    "packed_pages",
    "person_documents",
    "timestamp_cursor_gaps",
]

DEFAULT_CURSOR = Cursor(datetime(2023, 12, 1, tzinfo=UTC))

ORDERS = NestingSpec(
    root_table="orders",
    key="o_orderkey",
    columns={"o_orderkey": "o_orderkey", "o_totalprice": "o_totalprice"},
    branches=(
        Branch(
            link_table="lineitem",
            root_ref="l_orderkey",
            member_ref="l_partkey",
            member_table="part",
            member_key="p_partkey",
            member_name="p_type",
            lists=(ListField("part_types"),),
        ),
        Branch(
            link_table="lineitem",
            root_ref="l_orderkey",
            member_ref="l_suppkey",
            role="l_returnflag",
            member_table="supplier",
            member_key="s_suppkey",
            member_name="s_name",
            lists=(
                ListField("accepted_names", role="A"),
                ListField("returned_names", role="R"),
                ListField("open_names", role="N"),
                ListField("accepted", role="A", objects=True),
                ListField("returned", role="R", objects=True),
            ),
        ),
    ),
    fields=(
        "o_orderkey",
        "o_totalprice",
        "part_types",
        "accepted_names",
        "returned_names",
        "open_names",
        "accepted",
        "returned",
    ),
)


def film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per film, with the latest change time across the film, its genres and its people."""
    return build_documents(read_catalog(spark, data_dir))


def person_documents(spark: SparkSession, data_dir: str, n_best: int = 10) -> DataFrame:
    """Build one document per person, with their roles, film count and top-rated films."""
    return build_member_documents(read_catalog(spark, data_dir), PEOPLE, n_best)


def genre_documents(spark: SparkSession, data_dir: str, n_best: int = 10) -> DataFrame:
    """Build one document per genre, with its film count and top-rated films."""
    return build_member_documents(read_catalog(spark, data_dir), GENRES, n_best).drop(
        "roles"
    )


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per order, with its part types and suppliers by return flag, reusing the nesting logic."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("orders", "lineitem", "part", "supplier")
    }
    return build_nested_documents(ORDERS, tables)


def next_changed_page(
    spark: SparkSession,
    data_dir: str,
    cursor: Cursor = DEFAULT_CURSOR,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page of documents after ``cursor``, oldest change first, with the cursor for the next page."""
    documents = build_pending_documents(
        read_catalog(spark, data_dir), cursor, page_size
    )
    page = documents.agg(
        sort_array(collect_list(struct(CHANGE_TIME, *DOCUMENT_FIELDS))).alias("page")
    )
    last_document = try_element_at("page", lit(-1))
    exploded = page.select(
        last_document[CHANGE_TIME].alias("next_cursor"),
        last_document["id"].alias("next_cursor_id"),
        "page",
    ).select("*", posexplode("page").alias("index", "document"))
    fields = (
        col("document")[field].alias(field) for field in (*DOCUMENT_FIELDS, CHANGE_TIME)
    )
    return exploded.select(
        *fields, (col("index") + 1).alias("place"), "next_cursor", "next_cursor_id"
    )


def packed_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate all timestamped documents by change time, returning one JSON array and cursor per page."""
    catalog = read_catalog(spark, data_dir)
    return pack_pages(
        build_documents(catalog), change_times(FILMS, catalog.tables()), page_size
    )


def film_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest film, person and genre timestamps per film, and the source row that sets its change time."""
    latest_changes = get_latest_source_changes(
        FILMS, read_catalog(spark, data_dir).tables()
    )
    entities = ("film_work", "person", "genre")
    change_time = greatest(*(f"{entity}.stamp" for entity in entities))
    cause = coalesce(
        *(
            when(
                col(f"{entity}.stamp") == change_time,
                struct(lit(entity).alias("entity"), f"{entity}.id"),
            )
            for entity in entities
        )
    )
    return latest_changes.select(
        "id",
        col("film_work.stamp").alias("film_updated_at"),
        col("person.stamp").alias("people_updated_at"),
        col("genre.stamp").alias("genres_updated_at"),
        change_time.alias(CHANGE_TIME),
        cause["entity"].alias("cause"),
        cause["id"].alias("cause_id"),
    )


def change_fanout(
    spark: SparkSession, data_dir: str, cursor: Cursor = DEFAULT_CURSOR
) -> DataFrame:
    """Count the document rebuilds each changed person or genre triggers in the next sync, in total and exclusively."""
    fanout = compute_fanout(FILMS, read_catalog(spark, data_dir).tables(), cursor)
    return fanout.withColumnsRenamed(
        {"member_id": "id", "stamp": "updated_at", "n_documents": "n_films"}
    )


def cursor_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each job's saved state is valid, how many films are pending, and the cursor after loading them."""
    states = read_table(spark, data_dir, "sync_state").select(
        "job_name", saved_time(col("content")).alias("saved")
    )
    cursors = states.select(
        "job_name",
        col("saved").isNotNull().alias("usable"),
        coalesce("saved", timestamp_literal(INITIAL_CURSOR.at)).alias("cursor"),
    )
    film_changes = change_times(
        FILMS, read_catalog(spark, data_dir).tables(), MIN_CURSOR
    )
    return compute_backlog(cursors, film_changes, "job_name").select(
        "job_name",
        "usable",
        cursor_text("cursor").alias("cursor_text"),
        "n_due",
        cursor_text(coalesce("newest_due", "cursor")).alias("next_cursor_text"),
    )


def timestamp_cursor_gaps(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Find the films skipped by timestamp-only pagination, so that affected targets can be backfilled."""
    return find_skipped_by_time_cursor(
        change_times(FILMS, read_catalog(spark, data_dir).tables()), page_size
    )
