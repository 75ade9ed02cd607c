"""Test that jobs keep shuffle volume near the minimum, even when their key sets are too large to broadcast."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import md5

import pytest

from docloom.cursor import Cursor
from docloom.jobs.search_index import SearchIndex
from docloom.operators import prediction, sizing
from docloom.operators.changes import due_keys
from docloom.operators.edits import apply_edits
from docloom.operators.films import FILMS, build_documents
from docloom.operators.joins import flag_matching_keys, anti_join_keys
from docloom.operators.sizing import BROADCAST_LIMIT_SETTING, estimate_size_bytes
from docloom.plans import sync
from docloom.plans.index import corpus_index, inverted_index
from docloom.plans.learning import _build_word_features
from docloom.plans.source import snapshot_change_capture
from docloom.scratch import materialize
from docloom.sinks.batches import get_latest_batch_rows
from docloom.sinks.target import ChangeSet, DocumentTarget
from docloom.sources.catalog import read_catalog
from docloom.sources.tables import read_table
from tests.support import Dataset, assert_rows, day, collect_rows, settings_changed

N_FILMS = 8000
N_PEOPLE = 16_000
N_CREDITS = 64_000
LATER = datetime(2023, 12, 20, tzinfo=UTC)
LATEST = datetime(2024, 1, 3, tzinfo=UTC)

# A few hundred keys exceed this broadcast limit, but a filter built from a few thousand keys still fits.
LOW_BROADCAST_LIMIT_CONF = {
    BROADCAST_LIMIT_SETTING: "100000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def key(prefix: str, number: int) -> str:
    return md5(f"{prefix}{number}".encode()).hexdigest()


@pytest.fixture(scope="module")
def many_films(tmp_path_factory) -> Dataset:
    """Build a synthetic catalog. Every third film and every seventh person is newer, and edits delete some credits."""
    films = [
        (
            key("f", n),
            "Film",
            key("text", n),
            5.0 if n else 1e300,
            day(1) if n % 3 else LATER,
        )
        for n in range(N_FILMS)
    ]
    credits = [
        (key("f", n // 8), key("p", n % N_PEOPLE), "actor" if n % 5 else None)
        for n in range(N_CREDITS)
    ]
    edits = [
        (n, LATEST, "person_film_work", "delete", *link, *[None] * 4)
        for n, link in enumerate(credits[::31])
    ]
    return Dataset.write(
        tmp_path_factory.mktemp("many"),
        film_work=films,
        person=[
            (key("p", n), f"Person {n}", day(1 if n % 7 else 3))
            for n in range(N_PEOPLE)
        ],
        person_film_work=credits,
        catalog_edits=edits,
    )


@pytest.fixture
def shuffled_rows(spark, task_total) -> Iterator[Callable[[Callable], int]]:
    with settings_changed(spark, LOW_BROADCAST_LIMIT_CONF):
        yield partial(task_total, "Shuffle Records Written")


def test_anti_join_on_large_key_set_avoids_shuffle(spark, shuffled_rows):
    df = spark.range(40_000).selectExpr(
        "id", "CAST(nullif(id % 20000, 3) AS INT) AS key"
    )
    keys = materialize(spark.range(0, 20_000, 3).toDF("key"), "keys")
    unmatched = anti_join_keys(df, keys)
    expected = collect_rows(df.filter("key IS NULL OR key % 3 > 0"))
    assert shuffled_rows(lambda: assert_rows(unmatched, expected)) == 0


@pytest.mark.parametrize("step", [3, 5000])
def test_flag_matching_keys_avoids_shuffle(spark, shuffled_rows, step):
    df = spark.range(40_000).selectExpr(
        "id", "CAST(nullif(id % 20000, 3) AS INT) AS key"
    )
    keys = materialize(spark.range(0, 20_000, step).toDF("key"), "keys")
    flagged = flag_matching_keys(df, keys, "flag")
    expected = collect_rows(df.selectExpr("*", f"key % {step} <=> 0 AS flag"))
    assert shuffled_rows(lambda: assert_rows(flagged, expected)) == 0


def test_full_reindex_matches_previous_ids_without_shuffle(
    spark, many_films, shuffled_rows
):
    reindexed = sync.full_reindex(spark, many_films.dir)
    assert shuffled_rows(lambda: collect_rows(reindexed)) == 0


def test_reading_edited_table_avoids_shuffle(spark, many_films, shuffled_rows):
    edited = apply_edits(
        read_catalog(spark, many_films.dir),
        read_table(spark, many_films.dir, "catalog_edits"),
    )
    expected = [
        link
        for index, link in enumerate(many_films.rows("person_film_work"))
        if index % 31
    ]
    assert shuffled_rows(lambda: assert_rows(edited.person_film_work, expected)) == 0


def test_look_back_sync_counts_recovered_films_without_shuffling_text(
    spark, as_if_huge, task_total, tmp_path
):
    films = [
        (
            f"f{n}",
            "Old",
            "".join(key(f"{n}-", word) for word in range(1000)),
            0.0,
            day(2),
        )
        for n in range(10)
    ]
    late_films = [
        ("f0", "New", *films[0][2:]),
        (*films[1][:3], -0.0, day(2)),
        ("f10", "Added", None, None, day(2)),
    ]
    edits = [
        (n, day(4), "film_work", "update", film[0], None, None, *film[1:])
        for n, film in enumerate(late_films)
    ]
    edits.append(
        (9, day(6), "genre", "insert", "g", None, None, "Drama", None, None, day(1))
    )
    data = Dataset.write(tmp_path, film_work=films, catalog_edits=edits)
    run_metrics = sync.look_back_sync(spark, data.dir, times=[day(3), day(5)]).select(
        "n_due", "n_recovered_films"
    )
    assert (
        task_total(
            "Shuffle Bytes Written",
            lambda: assert_rows(run_metrics, [(10, 0), (11, 2)]),
        )
        < 32_000
    )


def test_superseded_rows_are_dropped_before_shuffle(spark, shuffled_rows):
    batch_1 = spark.range(60_000).selectExpr(
        "md5(string(id DIV 20)) AS key", "id", "1 AS batch_no"
    )
    batch_2 = batch_1.filter("id < 30000 AND id % 2 = 0").selectExpr(
        "key", "id", "2 AS batch_no"
    )
    log = materialize(batch_1.union(batch_2), "log")
    expected = collect_rows(batch_1.filter("id >= 30000").union(batch_2))
    assert (
        shuffled_rows(
            lambda: assert_rows(
                get_latest_batch_rows(log, ["key"], log.filter("batch_no = 2")),
                expected,
            )
        )
        < 30_000
    )


def build_index(spark, data: Dataset) -> SearchIndex:
    stop_words = read_table(spark, data.dir, "stop_words")
    return SearchIndex.build(
        read_catalog(spark, data.dir), stop_words, f"{data.dir}/index"
    )


def test_index_build_does_not_shuffle_postings(spark, task_total, tmp_path):
    films = [
        (f"f{n}", None, " ".join(f"w{word}" for word in range(100)), None, day(1))
        for n in range(200)
    ]
    data = Dataset.write(tmp_path, film_work=films)
    indexes = []
    assert (
        task_total(
            "Shuffle Records Written", lambda: indexes.append(build_index(spark, data))
        )
        < 5000
    )
    assert indexes[0].postings().count() == 20_000
    assert_rows(indexes[0].field_totals(), [("description", 200, 100.0)])


def test_partial_document_build_does_not_shuffle_all_credits(
    spark, many_films, shuffled_rows
):
    catalog = read_catalog(spark, many_films.dir)
    changed_ids = materialize(
        catalog.film_work.filter(catalog.film_work.updated_at == LATER).select("id"),
        "due",
    )
    expected = [
        film
        for film in many_films.rows("film_documents")
        if film["last_update_at"] == LATER
    ]
    assert (
        shuffled_rows(
            lambda: assert_rows(build_documents(catalog, changed_ids), expected)
        )
        < N_CREDITS
    )


def test_document_build_partitions_scale_with_source_size(
    spark, many_films, monkeypatch
):
    monkeypatch.setattr(
        "docloom.operators.nesting.PORTION_BYTES", 100_000, raising=False
    )
    with settings_changed(spark, LOW_BROADCAST_LIMIT_CONF):
        documents = materialize(
            build_documents(read_catalog(spark, many_films.dir)), "documents"
        )
    assert len(documents.inputFiles()) > 10
    assert_rows(documents, many_films.rows("film_documents"))


def test_skewed_film_credits_are_deduplicated_before_shuffle(
    spark, task_total, monkeypatch, tmp_path
):
    monkeypatch.setattr("docloom.operators.nesting.PORTION_BYTES", 1000, raising=False)
    credits = [
        ("f0", f"p{n % 3}", "actor" if n % 2 else None) for n in range(30_000)
    ] + [("f1", "p0", "writer")]
    data = Dataset.write(
        tmp_path,
        film_work=[(f"f{n}", "Film", None, 5.0, day(1)) for n in range(3)],
        person=[("p0", "Ann Lee", day(2)), ("p1", None, day(3))],
        person_film_work=credits,
    )
    documents = build_documents(read_catalog(spark, data.dir))
    assert (
        task_total(
            "Shuffle Records Written",
            lambda: assert_rows(documents, data.rows("film_documents")),
        )
        < 100
    )


def test_target_is_smaller_than_plain_document_table(spark, many_films, tmp_path):
    documents = materialize(
        build_documents(read_catalog(spark, many_films.dir)), "documents"
    )
    DocumentTarget(spark, str(tmp_path)).load(documents)
    assert sum(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    ) < 0.75 * estimate_size_bytes(documents)


def test_index_summary_does_not_shuffle_films_once_per_field(
    spark, task_total, tmp_path
):
    films = [(f"f{n}", "Road", "Trip", 5.0, day(1)) for n in range(500)]
    credits = [
        (film[0], "p", role)
        for film in films
        for role in ("actor", "writer", "director")
    ]
    data = Dataset.write(
        tmp_path,
        film_work=films,
        person=[("p", "Ann Lee", None)],
        person_film_work=credits,
    )
    assert task_total(
        "Shuffle Records Written", build_index(spark, data).summary().collect
    ) < 7 * len(films)


def test_term_dictionary_build_does_not_shuffle_person_names(
    spark, task_total, tmp_path
):
    people = [(f"p{n}", f"a{n // 50} b{n % 50}", None) for n in range(2500)]
    films = [(f"f{n}", None, None, None, day(1)) for n in range(50)]
    credits = [(f"f{n % 50}", f"p{n}", "director") for n in range(len(people))]
    data = Dataset.write(
        tmp_path, film_work=films, person=people, person_film_work=credits
    )
    documents = materialize(
        build_documents(read_catalog(spark, data.dir)).repartition(4), "documents"
    )
    index = SearchIndex(f"{data.dir}/index", read_table(spark, data.dir, "stop_words"))
    assert task_total(
        "Shuffle Records Written", lambda: index.apply(ChangeSet(documents))
    ) < len(people)
    assert index.rows("term").count() == 100


def test_clustered_snapshot_is_smaller_than_source(spark, many_films, tmp_path):
    catalog = read_catalog(spark, many_films.dir)
    assert estimate_size_bytes(
        catalog.cluster_to(str(tmp_path)).film_work
    ) < 0.75 * estimate_size_bytes(catalog.film_work)


def assert_due_keys(spark, data: Dataset, since: datetime) -> None:
    expected = [
        (film["id"],)
        for film in data.rows("film_documents")
        if film["last_update_at"] > since
    ]
    assert_rows(
        due_keys(FILMS, read_catalog(spark, data.dir).tables(), Cursor(since)), expected
    )


def test_person_changes_propagate_without_shuffling_all_credits(
    spark, many_films, shuffled_rows
):
    assert (
        shuffled_rows(lambda: assert_due_keys(spark, many_films, day(2)))
        < N_CREDITS / 2
    )


@pytest.fixture
def small_portions(monkeypatch) -> None:
    monkeypatch.setattr(sizing, "MOST_GROUPED_BYTES", 50_000)


def test_inverted_index_partitions_scale_with_source_size(
    spark, many_films, small_portions
):
    assert len(inverted_index(spark, many_films.dir).inputFiles()) > 10


def test_corpus_index_partitions_scale_with_corpus_size(
    spark, small_portions, tmp_path
):
    texts = [
        (n, " ".join(key(f"{n}-", word) for word in range(100))) for n in range(200)
    ]
    postings = corpus_index(spark, Dataset.write(tmp_path, documents=texts).dir)
    assert len(postings.inputFiles()) > 10 and postings.count() == 20_000


def test_full_reindex_shuffles_edited_source_only_for_nesting(
    spark, many_films, shuffled_rows
):
    assert (
        shuffled_rows(lambda: collect_rows(sync.full_reindex(spark, many_films.dir)))
        < 2.5 * N_CREDITS
    )


def test_batch_replay_shuffles_less_than_full_load(spark, many_films, shuffled_rows):
    assert (
        shuffled_rows(
            lambda: collect_rows(sync.replay_failed_load(spark, many_films.dir))
        )
        < 4 * N_CREDITS
    )


def test_word_feature_partitions_scale_with_source_size(
    spark, many_films, small_portions
):
    features = _build_word_features(spark, read_catalog(spark, many_films.dir))
    assert features.rdd.getNumPartitions() > 10


def test_feature_value_join_partitions_scale_with_input_size(
    spark, small_portions, monkeypatch
):
    words = spark.range(100_000).selectExpr(
        "id DIV 20 AS id", "string(hash(id)) AS feature"
    )
    values = materialize(
        spark.range(5000).selectExpr("id", "double(nullif(id % 10, 0)) AS value"),
        "values",
    )
    features = materialize(prediction.with_bias(words, values), "features")
    materialized = {}

    def materialize_spy(df, label):
        return materialized.setdefault(label, materialize(df, label))

    monkeypatch.setattr(prediction, "materialize", materialize_spy)
    with settings_changed(spark, LOW_BROADCAST_LIMIT_CONF):
        assert prediction.predict_missing_values(features, values).count() == 500
    assert (
        len(materialized["features"].inputFiles()) > 10
        and len(materialized["feature-bags"].inputFiles()) > 10
    )


def test_due_keys_does_not_shuffle_credits_of_directly_changed_films(
    spark, many_films, shuffled_rows, tmp_path
):
    data = Dataset.write(
        tmp_path,
        film_work=[
            (key("f", n), None, None, None, day(3) if n % 10 else None)
            for n in range(N_FILMS)
        ],
        person=[(key("p", n), None, day(3 if n > 800 else 1)) for n in range(N_PEOPLE)],
        person_film_work=[
            tuple(link.values()) for link in many_films.rows("person_film_work")
        ],
    )
    assert shuffled_rows(lambda: assert_due_keys(spark, data, day(2))) < N_CREDITS


def test_repair_shuffles_credits_for_only_one_build(spark, many_films, shuffled_rows):
    assert (
        shuffled_rows(lambda: sync.repair_target(spark, many_films.dir)) < 3 * N_CREDITS
    )


def test_resend_shuffles_edited_source_only_for_nesting(
    spark, many_films, shuffled_rows
):
    assert (
        shuffled_rows(lambda: sync.resend_refused(spark, many_films.dir, most_people=6))
        < 4.5 * N_CREDITS
    )


def test_resend_report_does_not_shuffle_target(spark, many_films, shuffled_rows):
    report = sync.resend_refused(spark, many_films.dir).select("id", "title", "outcome")
    assert (
        shuffled_rows(lambda: assert_rows(report, [(key("f", 0), None, "refused")]))
        < N_FILMS / 10
    )


def test_change_capture_shuffles_snapshots_only_for_comparison(
    spark, many_films, shuffled_rows
):
    n_rows = N_FILMS + N_PEOPLE + N_CREDITS
    assert (
        shuffled_rows(lambda: snapshot_change_capture(spark, many_films.dir))
        < 2.5 * n_rows
    )


def test_change_capture_shuffles_unchanged_rows_as_hashes(
    spark, many_films, task_total
):
    with settings_changed(spark, LOW_BROADCAST_LIMIT_CONF):
        n_bytes = task_total(
            "Shuffle Bytes Written",
            lambda: snapshot_change_capture(spark, many_films.dir),
        )
    assert n_bytes < 2 * 32 * (N_FILMS + N_PEOPLE + N_CREDITS)


def test_change_capture_detects_value_and_null_swapped_between_columns(
    spark, tmp_path_factory
):
    old, new = (
        Dataset.write(
            tmp_path_factory.mktemp("snapshot"), film_work=[("f", *texts, None, None)]
        )
        for texts in [("Road", None), (None, "Road")]
    )
    changes = snapshot_change_capture(spark, old.dir, new.dir).select(
        "id", "op", "changed_columns"
    )
    assert_rows(changes, [("f", "update", ["description", "name"])])
