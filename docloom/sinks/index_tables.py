"""Tables optimized for lookups: sorted by lookup key so that Parquet statistics enable data skipping."""

from pyspark.sql import DataFrame

from docloom.sinks.releases import Releases

# Unlike Snappy, zstd also compresses non-repetitive text such as ids. Level 1 suits small pages.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

LOOKUP_OPTIONS = {
    **COMPRESSION,
    # Keep pages small, since a lookup reads at least one full page.
    "parquet.page.row.count.limit": 512,
    # Sorting by term scatters each film's id across the file. With Parquet's default of 1 MB, the id dictionary
    # overflows and the table becomes several times larger.
    "parquet.dictionary.page.size": 32 * 1024 * 1024,
}


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort so that each key spans few files. Secondary ``keys`` split a skewed leading key."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_index_table(df: DataFrame, path: str, *sort_columns: str) -> DataFrame:
    """Write a Parquet table with each file sorted by ``sort_columns``. Does not require a shuffle."""
    df.sortWithinPartitions(*sort_columns).write.options(**LOOKUP_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_index_table(df: DataFrame, path: str, *sort_columns: str) -> DataFrame:
    """Like ``write_index_table``, but publish the table as a new release that replaces the previous one."""
    with Releases(df.sparkSession, path).new() as release_dir:
        return write_index_table(df, release_dir, *sort_columns)
