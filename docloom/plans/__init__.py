"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also accept an output
path, which defaults to a new scratch directory.
"""

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries exported by this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{entry.name}")
        for entry in iter_modules(__path__)
        if not entry.ispkg
    )
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }
