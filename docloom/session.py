"""A SparkSession builder tuned for these jobs, and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Maximum number of keys in one IN predicate. Parquet recurses once per key.
KEYS_PER_FILTER = 250

# These settings only affect performance. Results are the same in any session.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lists are collected per film or per posting and are short, so many groups fit in memory at once.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # Write loaded and rejected rows to separate files in one pass, without sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Spark's default timestamp type (INT96) has no Parquet statistics, so cursor filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Up to this many keys, Parquet skips pages using each key. Longer lists are pushed down as a min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_FILTER),
    # When there are too many changed rows to broadcast, a Bloom filter still prunes most links before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    # A poll or micro-batch compiles more than the 100 classes Spark caches by default, and later ones reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "docloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session in UTC. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **TUNING_CONFIG,
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
