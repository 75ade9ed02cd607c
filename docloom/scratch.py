"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from docloom.files import UniqueDirectory

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.conf.get("spark.master").startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch root. DataFrames read from it lazily, so it is only deleted on exit."""
    key = (spark.conf.get("spark.app.id"), _get_shared_folder(spark))
    with _roots_lock:
        if key not in _roots:
            root_dir = UniqueDirectory(spark, key[1], "docloom-")
            root_dir.remove_on_exit()
            _roots[key] = root_dir.path
        return _roots[key]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new scratch directory path, cleaned up when the application or enclosing ``scratch_scope`` exits."""
    return UniqueDirectory(
        spark, _scope.get() or _get_scratch_root(spark), f"{label}-"
    ).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block when it exits. Use for each iteration of a long-running job."""
    scope_dir = UniqueDirectory(spark, _get_scratch_root(spark), "scope-")
    reset_token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(reset_token)
        scope_dir.remove()


def write_table(rows: DataFrame, path: str, *partition_by: str, **options) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table. This truncates lineage and gives the planner an accurate size."""
    return write_table(rows, scratch_folder(rows.sparkSession, label))
