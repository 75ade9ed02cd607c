"""Blue-green reindexing for changes to the strict schema: build a new target, then switch readers over to it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from docloom.jobs.sync import Sync
from docloom.sinks.releases import Releases
from docloom.sources.catalog import Catalog


class VersionedTarget:
    """Target versions under ``path``, each with its own schema and cursor. The latest complete version is live."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.releases = Releases(spark, path)

    def live(self) -> Sync | None:
        """Return the sync for the version that readers use and polls update, or None if none has been published."""
        release_dir = self.releases.current()
        return None if release_dir is None else Sync.under(self._spark, release_dir)

    def adopt(self, load_log_df: DataFrame) -> None:
        """Bootstrap the first version from a load log's current documents, unless a live version already exists."""
        if self.live() is None:
            with self.releases.new() as release_dir:
                Sync.under(self._spark, release_dir).target.adopt(load_log_df)

    def rebuild(self, catalog: Catalog, fields: Mapping[str, str]) -> Sync:
        """Run a full load into a new version and publish it. On failure, the live version is unchanged."""
        with self.releases.new() as release_dir:
            sync = Sync.under(self._spark, release_dir, fields=fields)
            sync.target.table.create()
            sync.poll(catalog)
        return self.live()
