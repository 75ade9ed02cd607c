"""Helpers for creating test datasets and comparing Spark results with expected rows."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from docloom.model import NAMES_TYPE, PEOPLE_TYPE
from docloom.plans.sql import definition
from docloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    NAMES_TYPE: pa.list_(pa.string()),
    PEOPLE_TYPE: pa.list_(pa.struct({"id": pa.string(), "name": pa.string()})),
}


def day(day_of_month: int) -> datetime:
    return datetime(2021, 1, day_of_month, tzinfo=UTC)


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


class Dataset:
    """A directory of Parquet input tables that tests can also read as Python rows or query with DuckDB."""

    def __init__(self, folder: Path):
        self.dir = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list[tuple]) -> "Dataset":
        """Write the given tables to Parquet, creating empty tables for any that are omitted."""
        for name in SCHEMAS:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
        return cls(folder)

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{self.dir}/{name}.parquet'"
                )
            return pa.table(connection.sql(query))

    @cache
    def rows(self, name: str) -> list[dict]:
        """Return the rows of the named input table or SQL definition."""
        return self.sql(
            f"FROM {name}" if name in SCHEMAS else definition(name)
        ).to_pylist()


@contextmanager
def settings_changed(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_ids(df: DataFrame) -> list[str]:
    return sorted(row.id for row in df.select("id").collect())


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each text and return a mapping from input to result."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(list(texts), pa.string())})
    ).repartition(4)
    return {
        row["value"]: row["result"]
        for row in collect_rows(df.withColumn("result", function(df.value)))
    }


def _normalize_value(value):
    """Recursively convert structs, rows and lists to tuples, and timestamps to UTC."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return f"({','.join(map(_sort_key, value))})"
    return f"{value + 0.0:.5g}" if isinstance(value, float) else repr(value)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, comparing columns by position and floats to a relative tolerance of 1e-9."""
    actual_rows = sorted(
        map(
            _normalize_value,
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        ),
        key=_sort_key,
    )
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not _values_equal(actual_row, expected_row):
            raise AssertionError(
                f"of {len(actual_rows)} and {len(expected_rows)} rows:\n{actual_row!r:.900}\n{expected_row!r:.900}"
            )
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:2],
        expected_rows[len(actual_rows) :][:2],
    )
