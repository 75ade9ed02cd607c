"""Exact deduplication using most-significant-digit (MSD) radix partitioning. Equality never relies on a hash.

All documents start in one group. Each round splits every group by its digit, the next byte range of the text. A
document drops out once it is the only member of its group, and a group is final once its texts are fully consumed.
Digits grow 8x per round, so most documents drop out after a short prefix and no text needs more than nine rounds.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    struct,
    substring,
    when,
    xxhash64,
)

from docloom.llm.corpus import (
    WHITESPACE,
    filter_kept_rows,
    row_key,
    materialize_and_clean_up,
    text_or_empty,
)
from docloom.operators.sizing import (
    broadcast_if_small,
    get_shuffle_partitions,
    repartition_small_input,
)
from docloom.scratch import materialize, scratch_folder, write_table

# Byte offsets of the digit boundaries. The last one is Spark's maximum string length.
DIGIT_BOUNDS = (0, *(128 * 8**level for level in range(8)), 2**31 - 1)

# Groups with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 256


def to_normalized_bytes(text: Column) -> Column:
    """Remove ASCII whitespace and return the UTF-8 bytes used to compare texts."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text).cast(
        "binary"
    )


def _build_radix_digits(docs: DataFrame) -> DataFrame:
    """Write ``(row, level, digit, ended)`` partitioned by level, so each round reads only the bytes it needs.

    Level 0 also holds the row's other ``columns`` and its ``rank`` among duplicates. The lowest rank is kept.
    """
    passthrough_df = docs.drop("text", "keep_id", "group_size", "kept")
    normalized_df = docs.select(
        monotonically_increasing_id().alias("row"),
        struct(passthrough_df["*"]).alias("columns"),
        length(text_or_empty()).alias("n_chars"),
        to_normalized_bytes(text_or_empty()).alias("bytes"),
    )
    doc_id = col("columns.doc_id")
    rank = struct(
        (-col("n_chars")).alias("shortness"),
        doc_id.isNull().alias("no_id"),
        doc_id,
        "row",
    )
    n_levels = 1 + sum(
        (length("bytes") > bound).cast("int") for bound in DIGIT_BOUNDS[1:-1]
    )
    digits = array(
        *(
            substring("bytes", start + 1, end - start)
            for start, end in pairwise(DIGIT_BOUNDS)
        )
    )
    exploded_df = normalized_df.withColumn("n_levels", n_levels).select(
        "row",
        "columns",
        "n_levels",
        rank.alias("rank"),
        posexplode(F.slice(digits, 1, col("n_levels"))).alias("level", "digit"),
    )
    level_zero_cols = (
        when(col("level") == 0, col(name)).alias(name) for name in ("columns", "rank")
    )
    digits_df = exploded_df.select(
        "row",
        "digit",
        (col("level") == col("n_levels") - 1).alias("ended"),
        *level_zero_cols,
        "level"
    )
    return write_table(digits_df, scratch_folder(docs.sparkSession, "digits"), "level")


def _split_groups_by_digit(members_df: DataFrame) -> DataFrame:
    """Split each group by digit and return ``(row, rank, ended, best, group_size)`` for non-singleton groups.

    Buckets are pre-aggregated before the shuffle. Large groups are salted to avoid skew, and each bucket's count
    is replicated only to the salts that contain its rows.
    """
    bucket_keys = ["group", "digit", "ended"]
    n_salts = least(
        ceil(col("group_size") / ROWS_PER_SALT),
        lit(get_shuffle_partitions(members_df.sparkSession)),
    )
    salted_df = members_df.select(
        "row", "rank", *bucket_keys, pmod(xxhash64("row"), n_salts).alias("salt")
    )
    buckets_df = salted_df.groupBy(*bucket_keys).agg(
        count("*").alias("group_size"),
        F.min("rank").alias("best"),
        collect_set("salt").alias("salts"),
    )
    shared_buckets_df = buckets_df.filter(col("group_size") > 1).withColumn(
        "salt", explode("salts")
    )
    return salted_df.join(shared_buckets_df, [*bucket_keys, "salt"]).select(
        "row", "rank", "ended", "best", "group_size"
    )


def _group_duplicates(docs: DataFrame) -> DataFrame:
    digits_df = _build_radix_digits(repartition_small_input(docs))
    level_zero_df = digits_df.filter(col("level") == 0)
    members_df = level_zero_df.withColumns(
        {"group": lit(0), "group_size": lit(None).cast("bigint")}
    )
    resolved_dfs = []
    for level in range(1, len(DIGIT_BOUNDS)):
        split_df = materialize(_split_groups_by_digit(members_df), "groups")
        resolved_dfs.append(
            split_df.filter("ended").select("row", "best", "group_size")
        )
        unresolved_df = split_df.filter(~col("ended")).select(
            "row", "rank", col("best.row").alias("group"), "group_size"
        )
        if unresolved_df.isEmpty():
            break
        members_df = (
            digits_df.filter(col("level") == level)
            .drop("rank")
            .join(broadcast_if_small(unresolved_df), "row")
        )
    groups_df = broadcast_if_small(reduce(DataFrame.union, resolved_dfs))
    best_rank = coalesce("best", "rank")
    return level_zero_df.join(groups_df, "row", "left").select(
        "columns.*",
        best_rank["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (best_rank["row"] == col("row")).alias("kept"),
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row of ``docs`` without its text, adding ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one group. Exactly one row
    per group is kept: the longest in code points, with ties broken by the lowest ``doc_id`` (nulls last).
    Repeated rows each count towards their group. Input columns with the same names as the output columns are
    overwritten, and empty input returns an empty result.
    """
    return materialize_and_clean_up(
        docs.sparkSession, "exact-duplicates", lambda: _group_duplicates(docs)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by ``find_exact_duplicates`` with all columns unchanged."""
    return filter_kept_rows(
        docs,
        find_exact_duplicates(docs.select("doc_id", "text", row_key().alias("key"))),
    )
