"""Genre facet counts for a search page sidebar. ``films`` must have ``id``, ``rating`` and ``genres`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    zeroifnull,
)

from docloom.functions.ratings import valid_rating_or_null
from docloom.operators.films import films_with_genres
from docloom.operators.joins import lookup_join
from docloom.operators.ranking import top_k_per_group
from docloom.operators.sizing import with_reliable_size, repartition_small_input
from docloom.operators.sketches import distinct_sketch
from docloom.sources.catalog import Catalog

ANY_ROLE = "any"


def aggregate_rating_bands(films: DataFrame) -> DataFrame:
    """Return ``(genre, band, n_films, mean_rating, genre_share)`` for each genre and rating band.

    ``genre`` is null for films without a genre, and ``band`` is null for films without a valid rating.
    """
    bands = (
        films.select(
            explode_outer("genres").alias("genre"),
            valid_rating_or_null(col("rating")).alias("rating"),
        )
        .groupBy("genre", floor("rating").cast("int").alias("band"))
        .agg(count("*").alias("n_films"), avg("rating").alias("mean_rating"))
    )
    return bands.withColumn(
        "genre_share",
        col("n_films") / F.sum("n_films").over(Window.partitionBy("genre")),
    )


def aggregate_hits_by_genre(hits: DataFrame, films: DataFrame) -> DataFrame:
    """Aggregate distinct ``(search_id, id)`` hits into ``(search_id, genre, n_films, mean_rating, total_hits)``."""
    hits = with_reliable_size(hits.select("search_id", "id"), "hits")
    enriched_hits = lookup_join(
        hits,
        with_reliable_size(films.select("id", "rating", "genres"), "film-genres"),
        "id",
    )
    genre_stats = (
        enriched_hits.select(
            "search_id", "rating", posexplode_outer("genres").alias("elem", "genre")
        )
        .groupBy("search_id", "genre")
        .agg(
            count("*").alias("n_films"),
            avg(valid_rating_or_null(col("rating"))).alias("mean_rating"),
            count_if(zeroifnull("elem") == 0).alias("n_first_here"),
        )
    )
    total_hits = F.sum("n_first_here").over(Window.partitionBy("search_id"))
    return genre_stats.withColumn("total_hits", total_hits).drop("n_first_here")


def _get_credits(catalog: Catalog, roles: Sequence[str]) -> DataFrame:
    credits = catalog.person_film_work.filter(col("role").isin(*roles))
    return credits.select(col("film_work_id").alias("id"), "person_id", "role")


def _explode_credits_by_genre(
    credits: DataFrame, catalog: Catalog, keys_like: DataFrame
) -> DataFrame:
    genres = (
        films_with_genres(catalog)
        .filter(col("genres").isNotNull())
        .select("id", "genres")
    )
    enriched_credits = lookup_join(
        credits, with_reliable_size(genres, "film-genres"), "id", keys_like=keys_like
    )
    return enriched_credits.select(
        explode("genres").alias("genre"), "role", "person_id"
    )


def rank_people_by_credits(catalog: Catalog, roles: Sequence[str], k: int) -> DataFrame:
    """Rank the top ``k`` people by film count for each genre and role.

    Returns ``(genre, role, place, person_id, full_name, n_films)``.
    """
    credits = _get_credits(catalog, roles)
    counts = (
        _explode_credits_by_genre(credits.distinct(), catalog, credits)
        .groupBy("genre", "role", "person_id")
        .agg(count("*").alias("n_films"))
        .join(
            catalog.person.select(col("id").alias("person_id"), "full_name"),
            "person_id",
        )
    )
    ranked = top_k_per_group(
        counts, ["genre", "role"], [desc("n_films"), "person_id"], k
    )
    return ranked.select("genre", "role", "place", "person_id", "full_name", "n_films")


def estimate_distinct_people(catalog: Catalog, roles: Sequence[str]) -> DataFrame:
    """Return ``(genre, role, approx_people)``. The ``ANY_ROLE`` row merges the per-role HyperLogLog sketches."""
    credits = _get_credits(catalog, roles)
    valid_credits = lookup_join(
        repartition_small_input(credits),
        catalog.person.select(col("id").alias("person_id")),
        "person_id",
        "left_semi",
    )
    return (
        _explode_credits_by_genre(valid_credits, catalog, credits)
        .groupBy("genre", "role")
        .agg(distinct_sketch("person_id").alias("sketch"))
        .withColumn("role", explode(array("role", lit(ANY_ROLE))))
        .groupBy("genre", "role")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_people"))
    )
