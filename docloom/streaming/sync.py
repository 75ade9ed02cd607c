"""Streaming sync that keeps the target up to date from the edit stream instead of by polling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode
from pyspark.sql.streaming import StreamingQuery

from docloom.cursor import INITIAL_CURSOR
from docloom.jobs.sync import Forward, Sync
from docloom.operators.edits import apply_edits, net_edits, touched_films
from docloom.operators.films import FILMS, build_documents
from docloom.operators.joins import build_key_predicate, collect_keys_if_small
from docloom.retry import Backoff
from docloom.scratch import materialize
from docloom.session import run_concurrently
from docloom.sinks.batches import BATCH_NO
from docloom.sinks.releases import Releases
from docloom.sinks.target import ChangeSet
from docloom.sources.catalog import Catalog, read_catalog
from docloom.sources.tables import SCHEMAS
from docloom.streaming.job import StreamJob

_EDIT_TYPES = {
    column: data_type
    for column, data_type in SCHEMAS["catalog_edits"].items()
    if column != "committed_at"
}


def _key_edits_by_id(edits: DataFrame) -> DataFrame:
    """Return the net edits with ``filed_under`` as the lookup key. Link edits get one row for each of their two ids."""
    return net_edits(edits).withColumn(
        "filed_under", explode(array_compact(array("id", "linked_id")))
    )


class ContinuousSync(StreamJob):
    """Rebuilds the films affected by each micro-batch of edits, regardless of their timestamps.

    Unlike polling, this captures deletes, link edits and backdated edits. ``catalog`` is the source as of the
    start of the stream. The job stores a clustered snapshot of it and appends each batch's edits to a separate
    clustered table. Each batch looks up the rows and earlier edits of its affected films, and rewrites neither.
    ``forward`` receives the initial load and every batch's changes. With ``follow=True``, it is retried
    indefinitely during outages.
    """

    source = "catalog_edits"
    columns = tuple(_EDIT_TYPES)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog: Catalog,
        forward: Forward | None = None,
    ):
        super().__init__(spark, path)
        self._catalog = catalog
        self._forward = forward
        self._backoff = Backoff(retries=0)
        self._first_load = Sync.under(spark, self.path, forward=self._pass_on)
        self.target = self._first_load.target
        self._edits = self._table(
            "net_edits",
            {**_EDIT_TYPES, "filed_under": "string"},
            _key_edits_by_id,
            ["filed_under", "id"],
        )
        self.tables.append(self.target.table)

    def _pass_on(self, changes: ChangeSet) -> None:
        if self._forward is not None:
            self._backoff.call(lambda: self._forward(changes))

    def _snapshot(self) -> Catalog:
        releases = Releases(self.spark, f"{self.path}/source")
        if releases.current() is None:
            with releases.new() as release_dir:
                self._catalog.cluster_to(release_dir)
        return read_catalog(self.spark, releases.require_current())

    def _load_first(self) -> None:
        if self._first_load.state.load() is None and not self._edits.batches():
            self._first_load.poll(self._catalog)

    def start(self, stream: DataFrame, follow: bool = False) -> StreamingQuery:
        self._backoff = Backoff(retries=None if follow else 0)
        self._catalog, _ = run_concurrently(
            self.spark, self._snapshot, self._load_first
        )
        return super().start(stream, follow)

    def _edits_of(self, keys: list[str] | None) -> DataFrame:
        return self._edits.read().filter(build_key_predicate("filed_under", keys))

    def _parts_of(self, film_ids: DataFrame) -> list[str] | None:
        """Collect the ids of these films and every genre and person ever linked to them, or None if there are too many."""
        if (film_keys := collect_keys_if_small(film_ids)) is None:
            return None
        related_ids = film_ids.union(self._edits_of(film_keys).select("linked_id"))
        for branch in FILMS.branches:
            related_ids = related_ids.union(
                branch.links(self._catalog.tables())
                .filter(build_key_predicate("root_id", film_keys))
                .select("member_id")
            )
        return collect_keys_if_small(related_ids)

    def process(self, batch: DataFrame, token: str) -> None:
        edited_rows = (
            self._edits.append(_key_edits_by_id(batch), token)
            .select("entity", "id")
            .distinct()
        )
        edited_keys = collect_keys_if_small(edited_rows.select("id"))
        updated_catalog = apply_edits(self._catalog, self._edits_of(edited_keys))
        film_ids = materialize(
            touched_films(edited_rows, updated_catalog).select("id").distinct(),
            "touched-films",
        )
        if edited_keys is not None:
            updated_catalog = apply_edits(
                self._catalog, self._edits_of(self._parts_of(film_ids))
            )
        self._pass_on(
            self.target.refresh(
                film_ids,
                build_documents(updated_catalog, film_ids).filter(
                    INITIAL_CURSOR.precedes()
                ),
                token,
            )
        )

    def result(self) -> DataFrame:
        return self.target.documents().drop(BATCH_NO)
