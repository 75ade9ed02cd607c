"""Container and readers for the five tables of the film catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docloom.files import SharedPath
from docloom.model import member_sorted_table_name
from docloom.scratch import write_table
from docloom.session import run_concurrently
from docloom.sinks.index_tables import COMPRESSION, LOOKUP_OPTIONS, cluster_by_keys
from docloom.sources.tables import validate_file_schemas, read_table, table_path

LINK_TABLES = ("genre_film_work", "person_film_work")
CATALOG_TABLES = ("film_work", "genre", "person", *LINK_TABLES)


@dataclass(frozen=True)
class Catalog:
    """The film, genre and person tables, and the two link tables between them.

    A clustered snapshot also has ``copies`` of the link tables, clustered by genre or person id.
    """

    film_work: DataFrame
    genre: DataFrame
    person: DataFrame
    genre_film_work: DataFrame
    person_film_work: DataFrame
    copies: Mapping[str, DataFrame] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CATALOG_TABLES}

    def tables_and_copies(self) -> dict[str, DataFrame]:
        return {**self.tables(), **self.copies}

    def has_films(self) -> bool:
        return not self.film_work.isEmpty()

    def copy_to(self, folder: str) -> "Catalog":
        """Write the tables to a new directory in the layout that ``read_catalog`` expects."""
        tables = self.tables().items()
        writes = [
            partial(write_table, df, table_path(folder, name), **COMPRESSION)
            for name, df in tables
        ]
        return Catalog(*run_concurrently(self.film_work.sparkSession, *writes))

    def cluster_to(self, folder: str) -> "Catalog":
        """Write the tables like ``copy_to``, but clustered by key for point lookups by film, genre or person."""

        def write_clustered(name: str, df: DataFrame, keys: list[str]) -> None:
            cluster_by_keys(df, *keys).write.options(**LOOKUP_OPTIONS).parquet(
                table_path(folder, name)
            )

        tables = self.tables().items()
        layouts = [
            (name, df, df.columns[:2] if name in LINK_TABLES else ["id"])
            for name, df in tables
        ]
        layouts += [
            (member_sorted_table_name(name), df, keys[::-1])
            for name, df, keys in layouts
            if name in LINK_TABLES
        ]
        run_concurrently(
            self.film_work.sparkSession,
            *(partial(write_clustered, *layout) for layout in layouts),
        )
        return read_catalog(self.film_work.sparkSession, folder)


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalog from a directory of Parquet tables."""
    tables = {name: read_table(spark, data_dir, name) for name in CATALOG_TABLES}
    copies = {
        member_sorted_table_name(name): spark.read.schema(tables[name].schema).parquet(
            path
        )
        for name in LINK_TABLES
        if SharedPath(
            spark, path := table_path(data_dir, member_sorted_table_name(name))
        ).exists()
    }
    return Catalog(**tables, copies=copies)


def read_checked_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Validate the file schemas, then read the catalog. Use this in jobs that persist what they read."""
    validate_file_schemas(spark, data_dir, CATALOG_TABLES)
    return read_catalog(spark, data_dir)
