"""Build and analyze the graph of films and the people credited in them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from docloom.functions.tokens import tokenize
from docloom.operators.graph import connected_components, assign_node_ids, page_rank
from docloom.operators.joins import lookup_join
from docloom.operators.sizing import with_reliable_size
from docloom.scratch import materialize
from docloom.sources.catalog import Catalog

FILM = "film_work"
PERSON = "person"


def build_credit_graph(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Return ``(entity, id, node)`` nodes for all films and people, and one edge per credit linking them."""
    films = catalog.film_work.select(lit(FILM).alias("entity"), "id")
    nodes = assign_node_ids(films.union(catalog.person.select(lit(PERSON), "id")))

    def get_node_ids(entity: str, join_key: str, endpoint: str) -> DataFrame:
        return nodes.filter(col("entity") == entity).select(
            col("id").alias(join_key), col("node").alias(endpoint)
        )

    credits = catalog.person_film_work
    edges = lookup_join(credits, get_node_ids(PERSON, "person_id", "a"), "person_id")
    edges = lookup_join(
        edges,
        get_node_ids(FILM, "film_work_id", "b"),
        "film_work_id",
        keys_like=credits,
    )
    return nodes, edges.select("a", "b")


def find_film_components(catalog: Catalog) -> DataFrame:
    """Return each film's connected component in the credit graph as ``(id, component_id, n_films, n_people)``."""
    nodes, edges = build_credit_graph(catalog)
    members = materialize(
        nodes.join(connected_components(edges), "node", "left"), "members"
    )
    is_film = col("entity") == FILM
    component_stats = (
        members.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min(when(is_film, col("id"))).alias("least_film"),
            count_if(is_film).alias("n_films"),
            count_if(~is_film).alias("n_people"),
        )
    )
    return lookup_join(
        members.filter(is_film),
        with_reliable_size(component_stats, "groups"),
        "component",
        "left",
    ).select(
        "id",
        coalesce("least_film", "id").alias("component_id"),
        coalesce("n_films", lit(1)).alias("n_films"),
        zeroifnull("n_people").alias("n_people"),
    )


def compute_popularity(catalog: Catalog, iterations: int) -> DataFrame:
    """Return the PageRank of each film and person with a credit as ``(entity, id, degree, score)``."""
    nodes, edges = build_credit_graph(catalog)
    return nodes.join(page_rank(edges, iterations), "node").select(
        "entity", "id", "degree", "score"
    )


def find_duplicate_people(catalog: Catalog) -> DataFrame:
    """Cluster people who have the same normalized name and are transitively connected by shared films.

    Returns ``(person_id, full_name, cluster_id, cluster_size)``. Within a film, people with the same name are
    linked to one representative, which connects them without generating every pair.
    """
    normalized_name = array_join(tokenize(col("full_name")), " ").alias("name")
    people = assign_node_ids(
        catalog.person.select(
            col("id").alias("person_id"), "full_name", normalized_name
        )
    )
    duplicate_names = (
        people.filter(col("name") != "")
        .groupBy("name")
        .count()
        .filter(col("count") > 1)
    )
    candidates = lookup_join(
        people,
        with_reliable_size(duplicate_names.select("name"), "shared-names"),
        "name",
        "left_semi",
    )
    credits = lookup_join(
        catalog.person_film_work,
        with_reliable_size(candidates.drop("full_name"), "namesakes"),
        "person_id",
    )
    credits = materialize(
        credits.select(col("film_work_id").alias("id"), "name", "node"),
        "namesake-credits",
    )
    match_groups = (
        credits.groupBy("id", "name")
        .agg(F.min("node").alias("a"), F.max("node").alias("last"))
        .filter(col("a") != col("last"))
    )
    match_groups = lookup_join(
        materialize(match_groups, "meetings"),
        catalog.film_work.select("id"),
        "id",
        "left_semi",
    )
    edges = lookup_join(credits, match_groups, ["id", "name"]).select(
        "a", col("node").alias("b")
    )

    members = materialize(
        lookup_join(
            people,
            with_reliable_size(connected_components(edges), "components"),
            "node",
        ),
        "members",
    )
    clusters = members.groupBy("component").agg(
        F.min("person_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = lookup_join(
        members, with_reliable_size(clusters, "clusters"), "component"
    )
    return clustered.select("person_id", "full_name", "cluster_id", "cluster_size")
