"""Read the catalog from a live relational database with partitioned JDBC scans."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from docloom.functions.times import from_micros
from docloom.retry import Backoff, ServerUnavailable
from docloom.scratch import scratch_folder
from docloom.sources.catalog import CATALOG_TABLES, Catalog
from docloom.sources.tables import SCHEMAS, enforce_schema

T = TypeVar("T")

# Substrings that identify a lost or refused connection in JDBC errors propagated from Spark tasks.
CONNECTION_ERRORS = (
    "java.net.ConnectException",
    "java.net.NoRouteToHostException",
    "java.net.SocketException",
    "java.net.SocketTimeoutException",
    "java.net.UnknownHostException",
    "SQLNonTransientConnectionException",
    "SQLRecoverableException",
    "SQLTransientConnectionException",
    "FAILED_JDBC.CONNECTION",
    "I/O error occurred while sending to the backend",
    "terminating connection",
    "the database system is",
)


def build_partition_predicates(column: str, n_partitions: int) -> list[str]:
    """Build SQL predicates that partition random UUIDs evenly. Any other value, or null, also matches exactly one."""
    bounds = [
        f"'{uuid.UUID(int=(index << 128) // n_partitions)}'"
        for index in range(1, n_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


@dataclass(frozen=True)
class Database:
    """JDBC source for the catalog tables. ``options`` (credentials, fetch size, etc.) is passed to Spark's reader."""

    url: str
    schema: str = "content"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    scans_per_table: int = 8
    backoff: Backoff = Backoff()

    def patiently(self, read_fn: Callable[[], T]) -> T:
        """Run a database read, retrying connection errors with backoff. Other errors propagate immediately."""

        def attempt_read() -> T:
            try:
                return read_fn()
            except Exception as error:
                if any(pattern in str(error) for pattern in CONNECTION_ERRORS):
                    raise ServerUnavailable(
                        "the connection to the database failed"
                    ) from error
                raise

        return self.backoff.call(attempt_read)

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table range-partitioned on its first column, with predicate pushdown and column pruning."""
        predicates = build_partition_predicates(
            next(iter(SCHEMAS[name])), self.scans_per_table
        )
        properties = {"fetchsize": "10000", **self.options}
        df = spark.read.jdbc(
            self.url,
            f"{self.schema}.{name}",
            predicates=predicates,
            properties=properties,
        )
        return enforce_schema(df, name)

    def newest_stamp(self, spark: SparkSession) -> datetime | None:
        """Return the latest ``updated_at`` across all tables, using one statement for point-in-time consistency."""
        timestamped_tables = [
            name for name in CATALOG_TABLES if "updated_at" in SCHEMAS[name]
        ]
        query = " UNION ALL ".join(
            f"SELECT MAX(updated_at) AS newest FROM {self.schema}.{t}"
            for t in timestamped_tables
        )

        def fetch_max_micros() -> int | None:
            timestamps = spark.read.jdbc(
                self.url, f"({query}) maxima", properties=dict(self.options)
            )
            return timestamps.agg(F.max(unix_micros("newest"))).first()[0]

        micros = self.patiently(fetch_max_micros)
        return None if micros is None else from_micros(micros)

    def catalog(self, spark: SparkSession) -> Catalog:
        """Return the live tables. Every Spark action rescans them and may see different rows."""
        return Catalog(*(self.read_table(spark, name) for name in CATALOG_TABLES))

    def snapshot(self, spark: SparkSession) -> Catalog:
        """Copy the catalog to scratch storage with one read per table, retrying on connection errors."""
        return self.patiently(
            lambda: self.catalog(spark).copy_to(scratch_folder(spark, "snapshot"))
        )
