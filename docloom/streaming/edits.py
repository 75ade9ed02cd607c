"""Streaming jobs for catalog edits, which have at-least-once delivery and no ordering guarantee."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from docloom.files import SharedPath
from docloom.functions.times import HOUR, SECOND, floor_time, to_utc_date
from docloom.model import POLL_SECONDS, to_ddl
from docloom.operators import bursts
from docloom.operators.edits import commit_lag, is_delete, touched_films
from docloom.operators.joins import lookup_join
from docloom.scratch import materialize
from docloom.session import run_concurrently
from docloom.sources.catalog import Catalog
from docloom.sources.tables import SCHEMAS
from docloom.streaming.job import StreamJob


def _filter_unseen_edits(
    batch: DataFrame, seen: DataFrame, range_column: str
) -> DataFrame:
    """Return the distinct edits not in ``seen``, which is pruned to the batch's min/max of ``range_column``."""
    low, high = batch.agg(F.min(range_column), F.max(range_column)).first()
    seen_ids = seen.filter(col(range_column).between(lit(low), lit(high))).select(
        "edit_id"
    )
    return lookup_join(batch, seen_ids, "edit_id", "left_anti").distinct()


class EditIngestion(StreamJob):
    """Writes each edit exactly once to a plain Parquet table partitioned by commit date.

    Batches are deduplicated against the table itself. Duplicates share a commit date, so only partitions in the
    batch's date range are scanned, and a replayed batch appends only the missing edits.
    """

    source = "catalog_edits"

    def process(self, batch: DataFrame, token: str) -> None:
        dated_edits = batch.withColumn("commit_date", to_utc_date("committed_at"))
        new_edits = _filter_unseen_edits(
            dated_edits, self.result(), "commit_date"
        ).hint("rebalance", "commit_date")
        new_edits.write.mode("append").partitionBy("commit_date").parquet(
            f"{self.path}/edits"
        )

    def result(self) -> DataFrame:
        folder = f"{self.path}/edits"
        reader = self.spark.read.schema(
            to_ddl({**SCHEMAS[self.source], "commit_date": "date"})
        )
        return reader.parquet(
            *([folder] if SharedPath(self.spark, folder).exists() else [])
        )


class EditSummary(StreamJob):
    """Base class for aggregating deduplicated edits. Each batch appends a mergeable partial aggregate."""

    source = "catalog_edits"
    types: dict[str, str]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._seen = self._table(
            "seen", {"edit_id": "bigint"}, lambda ids: ids.select("edit_id").distinct()
        )
        self._summary = self._table("summary", self.types, self.merge)

    @abstractmethod
    def summarize(self, edits: DataFrame) -> DataFrame:
        """Compute a partial aggregate from deduplicated edits."""

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates that cover disjoint sets of edits."""

    def process(self, batch: DataFrame, token: str) -> None:
        new_edits = (
            _filter_unseen_edits(batch, self._seen.read(), "edit_id")
            if self._seen.batches()
            else batch.distinct()
        )
        ids = new_edits.select("edit_id").sortWithinPartitions("edit_id")
        run_concurrently(
            self.spark,
            lambda: self._seen.append(ids, token),
            lambda: self._summary.append(self.summarize(new_edits), token),
        )

    def result(self) -> DataFrame:
        return self._summary.merged()


class EditRates(EditSummary):
    """Counts edits, deletes, and edits with a commit lag above one poll interval, per hour and table."""

    columns = ("edit_id", "committed_at", "entity", "op", "updated_at")
    types = {
        "hour_start": "timestamp",
        "entity": "string",
        "n_edits": "bigint",
        "n_deletes": "bigint",
        "n_lagging": "bigint",
        "max_lag_micros": "bigint",
    }

    def summarize(self, edits: DataFrame) -> DataFrame:
        return edits.groupBy(
            floor_time("committed_at", HOUR).alias("hour_start"), "entity"
        ).agg(
            count("*").alias("n_edits"),
            count_if(is_delete()).alias("n_deletes"),
            count_if(commit_lag() > POLL_SECONDS * SECOND).alias("n_lagging"),
            F.max(commit_lag()).alias("max_lag_micros"),
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        sums = (
            F.sum(column).alias(column)
            for column in ("n_edits", "n_deletes", "n_lagging")
        )
        return partials.groupBy("hour_start", "entity").agg(
            *sums, F.max("max_lag_micros").alias("max_lag_micros")
        )


class EditBursts(EditSummary):
    """Sessionizes each row's edits into bursts with gaps of at most one poll interval. Late edits can merge bursts."""

    columns = ("edit_id", "committed_at", "entity", "id")
    types = bursts.SPAN_TYPES

    def summarize(self, edits: DataFrame) -> DataFrame:
        return bursts.build_hourly_spans(edits)

    def merge(self, partials: DataFrame) -> DataFrame:
        return bursts.merge_within_hours(partials)

    def result(self) -> DataFrame:
        return bursts.merge_across_hours(super().result())


class RebuildQueue(EditSummary):
    """Tracks the films affected by edits, directly or through the link tables of ``catalog``."""

    columns = ("edit_id", "committed_at", "entity", "id")
    types = {
        "id": "string",
        "n_direct": "bigint",
        "n_indirect": "bigint",
        "last_edit_id": "bigint",
        "last_committed_at": "timestamp",
    }

    def __init__(self, spark: SparkSession, path: str, catalog: Catalog):
        super().__init__(spark, path)
        self._catalog = catalog

    def summarize(self, edits: DataFrame) -> DataFrame:
        edited_rows = edits.groupBy("entity", "id").agg(
            count("*").alias("n_edits"),
            F.max("edit_id").alias("last_edit_id"),
            F.max("committed_at").alias("last_committed_at"),
        )
        n_direct = when(col("is_direct"), col("n_edits")).otherwise(0)
        affected_films = touched_films(
            materialize(edited_rows, "edited-rows"), self._catalog
        )
        return self.merge(
            affected_films.withColumns(
                {"n_direct": n_direct, "n_indirect": col("n_edits") - n_direct}
            )
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("id").agg(
            F.sum("n_direct").alias("n_direct"),
            F.sum("n_indirect").alias("n_indirect"),
            F.max("last_edit_id").alias("last_edit_id"),
            F.max("last_committed_at").alias("last_committed_at"),
        )
