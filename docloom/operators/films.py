"""Build documents from the film catalog, plus cleaned views of its links for use by other operators."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    greatest,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from docloom.cursor import INITIAL_CURSOR, Cursor
from docloom.functions.ratings import is_unindexable, valid_rating_or_null
from docloom.model import DOCUMENT_FIELDS, NESTED_FIELDS
from docloom.operators.changes import build_changed_documents, due_keys
from docloom.operators.joins import lookup_join
from docloom.operators.nesting import (
    Branch,
    ListField,
    NestingSpec,
    build_nested_documents,
)
from docloom.operators.ranking import top_k_per_group
from docloom.operators.sizing import with_reliable_size
from docloom.sources.catalog import Catalog

GENRES = Branch(
    link_table="genre_film_work",
    root_ref="film_work_id",
    member_ref="genre_id",
    member_table="genre",
    member_key="id",
    member_name="name",
    lists=(ListField("genre"),),
)
PEOPLE = Branch(
    link_table="person_film_work",
    root_ref="film_work_id",
    member_ref="person_id",
    role="role",
    member_table="person",
    member_key="id",
    member_name="full_name",
    lists=(
        ListField("director", role="director"),
        ListField("actors_names", role="actor"),
        ListField("writers_names", role="writer"),
        ListField("actors", role="actor", objects=True),
        ListField("writers", role="writer", objects=True),
    ),
)
FILMS = NestingSpec(
    root_table="film_work",
    key="id",
    columns={
        "id": "id",
        "imdb_rating": "rating",
        "title": "title",
        "description": "description",
    },
    branches=(PEOPLE, GENRES),
    fields=DOCUMENT_FIELDS,
    stamp="updated_at",
)

FILMS_WITH_DIRECTORS = replace(
    FILMS,
    branches=(
        replace(
            PEOPLE,
            lists=(
                *PEOPLE.lists,
                ListField("directors", role="director", objects=True),
            ),
        ),
        GENRES,
    ),
    fields=(*DOCUMENT_FIELDS, "directors"),
)


def build_documents(catalog: Catalog, film_ids: DataFrame | None = None) -> DataFrame:
    """Build documents with their change times for all films, or only for ``film_ids``, which must be distinct."""
    return build_nested_documents(FILMS, catalog.tables(), film_ids)


def build_pending_documents(
    catalog: Catalog, cursor: Cursor = INITIAL_CURSOR, limit: int | None = None
) -> DataFrame:
    """Build the documents that a sync from ``cursor`` must process. Films without a change time are excluded."""
    tables = catalog.tables_and_copies()
    return build_changed_documents(
        FILMS, tables, cursor, due_keys(FILMS, tables, cursor, limit)
    )


def rejection_reason(max_people: int | None = None) -> Column:
    """Return the reason the index would reject a document, or null if it is valid.

    A document is rejected if its rating is unindexable or it has more than ``max_people`` nested objects.
    """
    reason = when(is_unindexable(col("imdb_rating")), "bad_rating")
    if max_people is None:
        return reason
    return reason.when(
        sum(zeroifnull(array_size(field)) for field in NESTED_FIELDS) > max_people,
        "too_large",
    )


def loadable_documents(catalog: Catalog) -> DataFrame:
    """Return the documents that the target contains after a full load."""
    return build_pending_documents(catalog).filter(rejection_reason().isNull())


def filter_catalog_by_people(catalog: Catalog, ids: DataFrame) -> Catalog:
    """Filter the catalog's people and credits to ``ids``, a single column of distinct person keys."""
    ids = with_reliable_size(ids, "chosen-people")
    return replace(
        catalog,
        person=with_reliable_size(
            lookup_join(catalog.person, ids.toDF("id"), "id", "left_semi"), "people"
        ),
        person_film_work=lookup_join(
            catalog.person_film_work, ids.toDF("person_id"), "person_id", "left_semi"
        ),
        copies={},
    )


def films_with_genres(catalog: Catalog) -> DataFrame:
    """Add ``genres`` to each film: its sorted, distinct, non-null genre names, or null if it has none."""
    names = catalog.genre.filter(col("name").isNotNull()).select(
        col("id").alias("genre_id"), "name"
    )
    genres = (
        lookup_join(catalog.genre_film_work, names, "genre_id")
        .groupBy(col("film_work_id").alias("id"))
        .agg(sort_array(collect_set("name")).alias("genres"))
    )
    return catalog.film_work.join(genres, "id", "left")


def build_member_documents(catalog: Catalog, branch: Branch, top_k: int) -> DataFrame:
    """Build one document per member of ``branch`` (a person or genre), summarizing its films.

    Returns ``(id, <name>, roles, n_films, best_films, last_update_at)``. A member may be linked to a large part
    of the catalog, so its films are counted and ranked, and only the ``top_k`` are collected into an array.
    """
    tables = catalog.tables()
    links = branch.links(tables).filter(col("member_id").isNotNull())
    films = catalog.film_work.select(
        col("id").alias("root_id"), "title", "rating", "updated_at"
    )
    linked = lookup_join(links, films, "root_id")
    roles = linked.groupBy("member_id").agg(
        sort_array(collect_set("role")).alias("roles")
    )
    member_films = lookup_join(
        links.drop("role").distinct(), films, "root_id", keys_like=links
    )
    counts = member_films.groupBy("member_id").agg(
        count("*").alias("n_films"), F.max("updated_at").alias("films_updated_at")
    )
    rated_films = member_films.filter(valid_rating_or_null(col("rating")).isNotNull())
    film = struct(col("root_id").alias("id"), "title", "rating")
    top_films = (
        top_k_per_group(rated_films, ["member_id"], [desc("rating"), "root_id"], top_k)
        .groupBy("member_id")
        .agg(
            sort_array(collect_list(struct("place", film.alias("film"))))["film"].alias(
                "best_films"
            )
        )
    )
    members = tables[branch.member_table].withColumnRenamed(
        branch.member_key, "member_id"
    )
    return (
        members.join(counts, "member_id", "left")
        .join(roles, "member_id", "left")
        .join(top_films, "member_id", "left")
        .select(
            col("member_id").alias("id"),
            branch.member_name,
            when(size("roles") > 0, col("roles")).alias("roles"),
            zeroifnull("n_films").alias("n_films"),
            "best_films",
            greatest("updated_at", "films_updated_at").alias("last_update_at"),
        )
    )
