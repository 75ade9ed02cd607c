import math
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import raise_error

from docloom.cursor import INITIAL_CURSOR, Cursor
from docloom.jobs.reindex import VersionedTarget
from docloom.jobs.sync import Sync, run_polling_loop
from docloom.model import DOCUMENT_TYPES
from docloom.operators.films import loadable_documents
from docloom.plans import sync as plans
from docloom.plans.sql import definition
from docloom.sinks import batches
from docloom.sinks.bulk_files import BulkExport
from docloom.sinks.target import DocumentTarget
from docloom.sources.tables import SchemaError
from tests.six_films import IN_CHANGE_ORDER, SIX_FILMS
from tests.support import Dataset, assert_rows, day, collect_ids

DATED_FILM_IDS = sorted(IN_CHANGE_ORDER)


@pytest.fixture
def restart(spark, tmp_path):
    """Return a factory that simulates a restart by creating a new job on the same target and state directories."""
    return lambda **settings: Sync.at(
        spark, str(tmp_path / "movies"), str(tmp_path / "state"), **settings
    )


def list_files(directory) -> set:
    return {path for path in directory.rglob("*") if path.is_file()}


def inject_read_failure(catalog):
    return replace(
        catalog,
        genre=catalog.genre.withColumn(
            "name", raise_error("disk on fire").cast("string")
        ),
    )


def test_rerun_without_changes_writes_nothing(six_films, restart, tmp_path):
    restart().poll(six_films())
    files_before = list_files(tmp_path)
    assert restart().poll(six_films()) is None
    assert list_files(tmp_path) == files_before
    assert restart().state.load() == Cursor(day(5))


def test_empty_source_creates_no_files(six_films, restart, tmp_path):
    assert restart().poll(six_films(film_work=[])) is None
    assert not list_files(tmp_path)


def test_pagination_does_not_skip_films_with_tied_timestamps(six_films, restart):
    catalog = six_films()
    pages = [
        collect_ids(load.documents)
        for load in iter(lambda: restart().poll(catalog, limit=2), None)
    ]
    assert pages == [["f1", "f2"], ["f3", "f4"], ["f6"]]


def test_genre_update_fully_rebuilds_only_affected_films(six_films, restart):
    restart().poll(six_films())
    load = restart().poll(
        six_films(genre=[("g1", "Drama", day(1)), ("g2", "Thrills", day(6))])
    )
    assert_rows(
        load.documents.select("id", "genre"),
        [("f1", ["Drama", "Thrills"]), ("f3", ["Thrills"])],
    )
    assert collect_ids(restart().target.documents()) == DATED_FILM_IDS


def test_invalid_rating_is_quarantined_and_previous_version_is_kept_until_fixed(
    six_films, restart
):
    def poll_with_rating(rating: float, updated_day: int) -> list[float]:
        restart().poll(
            six_films(film_work=[("f2", "Alone", None, rating, day(updated_day))])
        )
        assert restart().state.load() == Cursor(day(updated_day))
        return [film.imdb_rating for film in restart().target.documents().collect()]

    assert poll_with_rating(5.0, 6) == poll_with_rating(1e99, 7) == [5.0]
    assert_rows(
        restart().target.quarantine().select("id", "imdb_rating", "reason"),
        [("f2", 1e99, "bad_rating")],
    )
    assert poll_with_rating(6.0, 8) == [6.0]
    assert restart().target.quarantine().isEmpty()


def test_corrupt_state_triggers_full_reload_without_duplicates(
    six_films, restart, tmp_path
):
    restart().poll(six_films())
    # Simulate a truncated state file.
    (tmp_path / "state" / f"{2:012}.json").write_text('{"last_record_date": "2021-01')
    assert restart().poll(six_films()).n_loaded == len(DATED_FILM_IDS)
    assert collect_ids(restart().target.documents()) == DATED_FILM_IDS


@pytest.mark.parametrize("state", ["damaged", "missing"])
@pytest.mark.parametrize("limit", [2, None], ids=["one page", "changed source"])
def test_corrupt_or_missing_state_preserves_stored_documents(
    spark, six_films, restart, tmp_path, state, limit
):
    stored_rows = restart().poll(six_films()).documents.drop("batch_no").collect()
    # Simulate a truncated state file.
    (tmp_path / "state" / f"{2:012}.json").write_text("{")
    sync = (
        restart()
        if state == "damaged"
        else Sync.at(spark, str(tmp_path / "movies"), str(tmp_path / "no state"))
    )
    one_deleted_one_invalid = [
        ("f2", "Loud", None, 9.9e99, day(2)),
        *SIX_FILMS["film_work"][2:],
    ]
    assert (
        sync.poll(
            six_films() if limit else six_films(film_work=one_deleted_one_invalid),
            limit,
        ).batch_no
        == 2
    )
    assert_rows(sync.target.documents().drop("batch_no"), stored_rows)


def test_resend_reprocesses_quarantine_atomically_and_idempotently(
    six_films, restart, tmp_path
):
    def failing_sink(_):
        raise PermissionError

    invalid_films = [(film_id, "Loud", None, 1e99, day(6)) for film_id in ("f7", "f8")]
    restart(most_people=2).poll(
        six_films(film_work=[*SIX_FILMS["film_work"], *invalid_films])
    )
    edited_catalog = six_films(film_work=[*SIX_FILMS["film_work"], invalid_films[0]])
    with pytest.raises(PermissionError):
        restart(forward=failing_sink).resend(edited_catalog)
    assert collect_ids(restart().target.quarantine()) == ["f1", "f7", "f8"]

    restart().resend(edited_catalog)
    files_before = list_files(tmp_path)
    restart().resend(edited_catalog)
    assert list_files(tmp_path) == files_before and restart().state.load() == Cursor(
        day(6)
    )
    restart().target.table.compact()
    assert (
        collect_ids(restart().target.quarantine()) == ["f7"]
        and collect_ids(restart().target.documents()) == DATED_FILM_IDS
    )


def test_failed_write_leaves_target_and_cursor_unchanged(six_films, restart):
    restart().poll(six_films(), until=day(2))
    with pytest.raises(Exception, match="disk on fire"):
        restart().poll(inject_read_failure(six_films()))
    assert collect_ids(restart().target.entries()) == ["f2"]
    assert restart().state.load() == Cursor(day(2))


def test_crash_before_cursor_is_saved_does_not_duplicate_batch(six_films, restart):
    def failing_sink(_):
        raise RuntimeError("stopped")

    catalog = six_films(
        film_work=[*SIX_FILMS["film_work"], ("f7", "Loud", None, 1e99, day(6))]
    )
    with pytest.raises(RuntimeError):
        restart(forward=failing_sink).poll(catalog)
    assert restart().state.load() is None
    restart().poll(catalog)
    assert collect_ids(restart().target.table.read()) == [*DATED_FILM_IDS, "f7"]


def test_late_commit_is_loaded_when_cursor_is_capped_at_watermark(six_films, restart):
    restart().poll(six_films(), complete_until=day(3))
    restart().poll(
        six_films(
            film_work=[*SIX_FILMS["film_work"], ("f7", "Late", None, 5.0, day(4))]
        )
    )
    assert collect_ids(restart().target.documents()) == [*DATED_FILM_IDS, "f7"]


def test_target_schema_mismatch_raises(six_films, restart):
    restart(fields={**DOCUMENT_TYPES, "budget": "bigint"}).target.table.create()
    with pytest.raises(SchemaError, match="budget"):
        restart().poll(six_films())


@pytest.mark.parametrize(
    "columns",
    [["id", "updated_at"], ["id", "7 AS name", "updated_at"]],
    ids=["missing", "int"],
)
def test_source_schema_mismatch_raises(spark, six_films, tmp_path, columns):
    catalog = six_films()
    replace(catalog, genre=catalog.genre.selectExpr(*columns)).copy_to(str(tmp_path))
    with pytest.raises(SchemaError, match="genre: name should be string"):
        plans.backfill_movies(spark, str(tmp_path))


def test_polling_backs_off_during_outage_and_compacts_batches(
    spark, six_films, restart, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_BATCHES", 2)
    catalog, waits = six_films(), []

    def poll(sync: Sync) -> None:
        if 1 <= len(waits) <= 8:
            raise ConnectionRefusedError
        sync.poll(catalog, limit=2)

    run_polling_loop(spark, restart(), poll, n_polls=3, sleep=waits.append)
    assert waits == [3, 0.2, 0.4, 0.8, 1.6, 3.2, 6.4, 10, 10, 3]
    assert collect_ids(restart().target.documents()) == DATED_FILM_IDS
    assert len(restart().target.table.batches()) == 2


# The second error is synthetic and mimics how Spark reports a truncated file.
@pytest.mark.parametrize(
    ("error", "n_waits"),
    [(ConnectionError(), 8), (RuntimeError("java.io.EOFException"), 0)],
)
def test_single_poll_retries_only_connection_errors_up_to_limit(
    spark, restart, error, n_waits
):
    def poll(_: Sync) -> None:
        raise error

    waits = []
    with pytest.raises(type(error)):
        run_polling_loop(spark, restart(), poll, n_polls=1, sleep=waits.append)
    assert len(waits) == n_waits


def test_repair_reconciles_changes_missed_by_cursor(six_films, restart):
    restart().poll(six_films())
    edited_catalog = six_films(
        film_work=[
            *SIX_FILMS["film_work"][:-1],
            ("f7", "Backdated", None, 5.0, day(2)),
        ],
        genre_film_work=SIX_FILMS["genre_film_work"][1:],
    )
    assert restart().poll(edited_catalog) is None
    assert_rows(
        restart().repair(edited_catalog),
        [("f1", "stale"), ("f6", "orphan"), ("f7", "missing")],
    )
    assert (
        restart().repair(edited_catalog).isEmpty()
        and restart().repair(six_films(film_work=[])).isEmpty()
    )
    assert_rows(
        restart().target.documents().drop("batch_no"),
        loadable_documents(edited_catalog).collect(),
    )


def test_readers_see_previous_target_until_rebuild_completes(
    spark, six_films, tmp_path
):
    versioned_target = VersionedTarget(spark, str(tmp_path))
    versioned_target.rebuild(six_films(), DOCUMENT_TYPES)
    with pytest.raises(Exception, match="disk on fire"):
        versioned_target.rebuild(inject_read_failure(six_films()), DOCUMENT_TYPES)
    previous_df = versioned_target.live().target.documents()
    new_sync = versioned_target.rebuild(
        six_films(film_work=SIX_FILMS["film_work"][1:2]), DOCUMENT_TYPES
    )
    assert collect_ids(previous_df) == DATED_FILM_IDS
    assert collect_ids(new_sync.target.documents()) == [
        "f2"
    ] and new_sync.state.load() == Cursor(day(2))


def test_failed_reindex_keeps_serving_documents_from_load_log(
    spark, datasets, tmp_path, monkeypatch
):
    data = datasets("awkward-1")
    monkeypatch.setattr(
        plans, "apply_edits", lambda catalog, _: inject_read_failure(catalog)
    )
    with pytest.raises(Exception, match="disk on fire"):
        plans.full_reindex(spark, data.dir, str(tmp_path))
    live_df = (
        VersionedTarget(spark, str(tmp_path))
        .live()
        .target.documents()
        .select(*DOCUMENT_TYPES)
    )
    assert_rows(
        live_df,
        [
            [entry[field] for field in DOCUMENT_TYPES]
            for entry in data.rows("current_entries")
        ],
    )


def test_reindexed_target_preserves_directors_through_sync_compaction_and_export(
    spark, six_films, tmp_path
):
    plans.full_reindex(
        spark,
        Dataset.write(tmp_path / "data", **SIX_FILMS).dir,
        str(tmp_path / "targets"),
    )
    release_dir = VersionedTarget(spark, str(tmp_path / "targets")).releases.current()
    Sync.under(spark, release_dir).poll(six_films(person=[("p3", "Bo Lim", day(6))]))
    target = DocumentTarget(spark, f"{release_dir}/movies")
    export = BulkExport(spark, str(tmp_path / "export"))
    target.table.compact()
    export.write(target.documents())
    assert_rows(
        export.read().filter("directors IS NOT NULL").select("id", "directors"),
        [("f1", [("p3", "Bo Lim")])],
    )


def get_documents_as_of(data: Dataset, as_of, query_name: str) -> list[dict]:
    return data.sql(
        f"WITH catalog_edits AS (FROM main.catalog_edits WHERE committed_at <= '{as_of}'), "
        f"merged AS MATERIALIZED ({definition('merge_source_edits')}) "
        f"FROM (WITH {definition('edited_tables')} {definition(query_name)})"
    ).to_pylist()


def test_polling_sync_ledger(spark, data):
    cursor, target_ids, expected = None, set(), []
    for week, poll_time in enumerate(plans.WEEKLY_POLLS):
        films = get_documents_as_of(data, poll_time, "dated_documents")
        changed = {
            film["id"]: film["last_update_at"]
            for film in films
            if film["last_update_at"] > (cursor or INITIAL_CURSOR.at)
        }
        loaded = changed.keys() & {
            film["id"]
            for film in get_documents_as_of(data, poll_time, "loadable_documents")
        }
        counts = (
            len(changed),
            len(changed) - len(loaded),
            len(loaded - target_ids),
            len(loaded & target_ids),
        )
        cursor, target_ids = max(changed.values(), default=cursor), target_ids | loaded
        expected.append((week + 1, poll_time, *counts, len(target_ids), cursor))
    assert_rows(plans.polling_sync_ledger(spark, data.dir), expected)


@pytest.mark.parametrize(("name", "percent"), [("awkward-1", 60), ("sf0.001", 99)])
def test_look_back_sync(spark, datasets, name, percent):
    data = datasets(name)
    entity_lags = defaultdict(list)
    edits = {
        edit["edit_id"]: edit
        for edit in data.rows("catalog_edits")
        if edit["updated_at"]
    }
    for edit in edits.values():
        entity_lags[edit["entity"]].append(edit["committed_at"] - edit["updated_at"])
    lookback = max(
        timedelta(),
        *(
            sorted(lags)[math.ceil(len(lags) * percent / 100) - 1]
            for lags in entity_lags.values()
        ),
    )

    cursor, target, expected = INITIAL_CURSOR.at, {}, []
    for poll_no, poll_time in enumerate(plans.WEEKLY_POLLS, 1):
        lower_bound = cursor - min(lookback, cursor - INITIAL_CURSOR.at)
        timestamps = [
            edits.pop(key)["updated_at"]
            for key, edit in list(edits.items())
            if edit["committed_at"] <= poll_time
        ]
        late_in_window = [ts > lower_bound for ts in timestamps if ts <= cursor]
        changed, loaded = (
            [
                (film.pop("last_update_at"), film)
                for film in films
                if film["last_update_at"] > lower_bound
            ]
            for films in (
                get_documents_as_of(data, poll_time, "dated_documents"),
                get_documents_as_of(data, poll_time, "loadable_documents"),
            )
        )
        n_recovered = sum(
            ts <= cursor and target.get(film["id"]) != film for ts, film in loaded
        )
        target |= {film["id"]: film for _, film in loaded}
        cursor = max([cursor, *(ts for ts, _ in changed)])
        counts = (
            len(changed),
            len(changed) - len(loaded),
            len(late_in_window),
            sum(late_in_window),
            n_recovered,
            len(target),
        )
        expected.append(
            (poll_no, poll_time, lookback // timedelta(microseconds=1), *counts, cursor)
        )
    assert_rows(plans.look_back_sync(spark, data.dir, percent=percent), expected)
