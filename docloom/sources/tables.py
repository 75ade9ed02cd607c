"""The declared schemas of the input tables, and readers that apply them."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docloom.model import DOCUMENT_TYPES, to_ddl
from docloom.session import run_concurrently

SCHEMAS: dict[str, dict[str, str]] = {
    "film_work": {
        "id": "string",
        "title": "string",
        "description": "string",
        "rating": "double",
        "updated_at": "timestamp",
    },
    "genre": {"id": "string", "name": "string", "updated_at": "timestamp"},
    "person": {"id": "string", "full_name": "string", "updated_at": "timestamp"},
    "genre_film_work": {"film_work_id": "string", "genre_id": "string"},
    "person_film_work": {
        "film_work_id": "string",
        "person_id": "string",
        "role": "string",
    },
    "catalog_edits": {
        "edit_id": "bigint",
        "committed_at": "timestamp",
        "entity": "string",
        "op": "string",
        "id": "string",
        "linked_id": "string",
        "role": "string",
        "name": "string",
        "description": "string",
        "rating": "double",
        "updated_at": "timestamp",
    },
    "loaded_movies": {
        "entry_id": "bigint",
        "batch_id": "bigint",
        "loaded_at": "timestamp",
        **DOCUMENT_TYPES,
    },
    "bulk_lines": {"request_id": "bigint", "line_no": "bigint", "body": "string"},
    "sync_state": {"job_name": "string", "content": "string"},
    "stop_words": {"word": "string", "lang": "string"},
    "saved_searches": {
        "search_id": "bigint",
        "kind": "string",
        "field": "string",
        "query_text": "string",
        "person_id": "string",
        "min_rating": "double",
        "max_rating": "double",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
    "orders": {"o_orderkey": "bigint", "o_totalprice": "double"},
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_returnflag": "string",
    },
    "part": {"p_partkey": "bigint", "p_type": "string"},
    "supplier": {"s_suppkey": "bigint", "s_name": "string"},
}


class SchemaError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name``. Raise ``SchemaError`` on a missing column or type mismatch."""
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in SCHEMAS[name].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"table {name}: {'; '.join(mismatches)}")
    return df.select(*SCHEMAS[name])


def validate_file_schemas(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> None:
    """Validate Parquet files against their declared schemas, since missing columns are otherwise read as nulls."""

    def validate_table(name: str) -> None:
        enforce_schema(spark.read.parquet(table_path(data_dir, name)), name)

    run_concurrently(spark, *(partial(validate_table, name) for name in names))
