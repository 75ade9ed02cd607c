"""Size estimation for join hints, and repartitioning of small inputs across the cluster."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from docloom.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.docloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Sizes are estimated from compressed files. Repetitive strings expand by this factor in a hash table.
EXPANSION_FACTOR = 16

# On-disk bytes per task for operations that fan out their input, such as tokenization.
MIN_BYTES_PER_TASK = 64 * 1024
MAX_BYTES_PER_TASK = 32 * 1024 * 1024

# A task that also groups or sorts the fanned-out rows holds them all in memory: about 20 to 50 times the on-disk size.
MOST_GROUPED_BYTES = 4 * 1024 * 1024

# Beyond this count, partitions grow in size instead.
MAX_PARTITIONS = 100_000

# The size that the planner reports for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate: the file size for a stored table, or an overestimate after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the largest on-disk size that fits the configured memory limit once decoded."""
    return (
        int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
        // EXPANSION_FACTOR
    )


def fits_broadcast(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= broadcast_limit(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the broadcast limit. Otherwise the join shuffles."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def hash_join_if_small(
    build_side: DataFrame, size_of: DataFrame | None = None, least_partitions: int = 1
) -> DataFrame:
    """Add a shuffle hash join hint to a side with unique keys if each partition is within the broadcast limit.

    This avoids sorting the other side. Above the limit, a sort-merge join is used, which can spill to disk.
    If given, ``size_of`` is measured instead of ``build_side`` and must be at least as large.
    """
    spark = build_side.sparkSession
    size_bytes = estimate_size_bytes(build_side if size_of is None else size_of)
    n_partitions = max(get_shuffle_partitions(spark), least_partitions)
    return (
        build_side.hint("shuffle_hash")
        if size_bytes <= broadcast_limit(spark) * n_partitions
        else build_side
    )


def with_reliable_size(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to get accurate size statistics, unless they already fit the broadcast limit.

    A few rows filtered from a large table are estimated at the full table size, so the other side of a join
    would be shuffled before Spark learns the actual size.
    """
    return rows if fits_broadcast(rows) else materialize(rows, label)


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def estimate_partitions(rows: DataFrame) -> int:
    """Return a partition count for a fan-out operation: one per core, unless the input is very small or very large.

    The minimum is two, because with a single partition Spark would run all downstream steps in that task too.
    """
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    usable_cores = min(
        size_bytes // MIN_BYTES_PER_TASK + 1, _default_parallelism(spark)
    )
    return max(
        2,
        usable_cores,
        min(size_bytes // MAX_BYTES_PER_TASK, get_shuffle_partitions(spark)),
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input whose files are too few and too small for the scan to use all cores."""
    n_cores = _default_parallelism(rows.sparkSession)
    is_small = (
        estimate_size_bytes(rows) < n_cores * MAX_BYTES_PER_TASK
        and len(rows.inputFiles()) < n_cores
    )
    return rows.repartition(estimate_partitions(rows)) if is_small else rows


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a fan-out, so that later aggregations within a key need no shuffle.

    An estimate that reaches the shuffle partition count may be far too high, so Spark is then allowed to coalesce
    small partitions.
    """
    spark = rows.sparkSession
    n_partitions = estimate_partitions(rows)
    is_unreliable = n_partitions == get_shuffle_partitions(
        spark
    ) and n_partitions > _default_parallelism(spark)
    return (
        rows.repartition(*keys)
        if is_unreliable
        else rows.repartition(n_partitions, *keys)
    )


def _source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``. Unlike the plan estimate, joins do not inflate it."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def partition_count_for_size(
    tables: Sequence[DataFrame], partition_bytes: float
) -> int | None:
    """Return how many partitions of at most ``partition_bytes`` the tables need together, at least one per core.

    Return None if they fit in a single partition or their size is unknown.
    """
    total_bytes = sum(
        min(_source_bytes(rows), estimate_size_bytes(rows)) for rows in tables
    )
    if total_bytes <= partition_bytes or any(
        _source_bytes(rows) >= UNKNOWN_BYTES for rows in tables
    ):
        return None
    return max(
        _default_parallelism(tables[0].sparkSession),
        min(math.ceil(total_bytes / partition_bytes), MAX_PARTITIONS),
    )


def repartition_to_fit_memory(
    rows: DataFrame, *keys: str, size_of: DataFrame | None = None
) -> DataFrame:
    """Like ``repartition_by_keys``, but size partitions so they can be grouped and sorted in memory after a fan-out.

    If given, ``size_of`` is measured instead of ``rows`` and should hold the same data in another form.
    """
    reference_df = rows if size_of is None else size_of
    if (input_bytes := _source_bytes(reference_df)) >= UNKNOWN_BYTES:
        return repartition_by_keys(rows, *keys)
    size_bytes = min(input_bytes, estimate_size_bytes(reference_df))
    usable_cores = min(
        size_bytes // MIN_BYTES_PER_TASK + 1, _default_parallelism(rows.sparkSession)
    )
    return rows.repartition(
        max(2, usable_cores, min(size_bytes // MOST_GROUPED_BYTES + 1, MAX_PARTITIONS)),
        *keys,
    )
