"""JDBC tests against an in-memory Derby database embedded in the Spark JVM."""

import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from docloom.cursor import Cursor
from docloom.jobs.sync import Sync
from docloom.operators import joins
from docloom.operators.changes import extract_changed_subset
from docloom.operators.films import FILMS, loadable_documents
from docloom.plans.source import source_extract
from docloom.retry import Backoff
from docloom.sources.database import Database, build_partition_predicates
from docloom.sources.tables import SCHEMAS
from tests.six_films import SIX_FILMS
from tests.support import assert_rows, day, collect_ids, collect_rows

DERBY_TYPES = {"string": "VARCHAR(200)", "double": "DOUBLE", "timestamp": "TIMESTAMP"}


def literal(value) -> str:
    """Format a value as a SQL literal. Derby timestamps have no time zone and are read as system local time."""
    if isinstance(value, datetime):
        return f"'{value.astimezone():%Y-%m-%d %H:%M:%S}'"
    return "NULL" if value is None else repr(value)


class Derby:
    def __init__(self, spark):
        url = f"jdbc:derby:memory:films{uuid.uuid4().hex}"
        self.database = Database(
            url,
            options={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
            scans_per_table=3,
        )
        self.execute = (
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
            .createStatement()
            .execute
        )
        for name, rows in SIX_FILMS.items():
            columns = ", ".join(
                f"{column} {DERBY_TYPES[data_type]}"
                for column, data_type in SCHEMAS[name].items()
            )
            self.execute(f"CREATE TABLE content.{name} ({columns})")
            for row in rows:
                self.insert(name, row)

    def insert(self, table: str, row: tuple) -> None:
        self.execute(
            f"INSERT INTO content.{table} VALUES ({', '.join(map(literal, row))})"
        )


@pytest.fixture
def derby(spark) -> Derby:
    return Derby(spark)


@pytest.fixture
def sync(spark, tmp_path) -> Sync:
    return Sync.at(spark, str(tmp_path / "movies"), str(tmp_path / "state"))


@pytest.mark.parametrize("n_ranges", [1, 2, 7])
def test_every_key_matches_exactly_one_partition_predicate(spark, n_ranges):
    keys = [None, "", "zzz", *(str(uuid.UUID(int=n << 120)) for n in range(256))]
    predicates = build_partition_predicates("id", n_ranges)
    match_counts = (
        spark.createDataFrame(keys, "string")
        .toDF("id")
        .select(sum(expr(f"IF({p}, 1, 0)") for p in predicates))
    )
    assert len(predicates) == n_ranges and {
        row[0] for row in match_counts.collect()
    } == {1}


def test_extract_copies_every_row(spark, derby):
    counts = source_extract(spark, derby.database).select("table_name", "n_rows")
    assert_rows(counts, [(name, len(rows)) for name, rows in SIX_FILMS.items()])


@pytest.mark.parametrize("pushed_keys", [0, 1, 100])
def test_polling_loads_database_changes_incrementally(
    spark, six_films, derby, sync, monkeypatch, pushed_keys
):
    monkeypatch.setattr(joins, "PUSHED_KEYS", pushed_keys)
    loaded = sync.poll_database(spark, derby.database).documents
    assert_rows(loaded.drop("batch_no"), collect_rows(loadable_documents(six_films())))
    assert sync.poll_database(spark, derby.database) is None

    derby.execute(
        f"UPDATE content.person SET full_name = 'Bo Lim', updated_at = {literal(day(6))} WHERE id = 'p3'"
    )
    loaded = sync.poll_database(spark, derby.database).documents
    assert_rows(
        loaded.select("id", "director", "actors_names"),
        [("f1", ["Bo Lim"], ["Ann Lee"])],
    )


def test_fetches_only_rows_for_changed_films(spark, derby):
    subset = extract_changed_subset(
        FILMS, derby.database.catalog(spark).tables(), Cursor(day(3))
    )
    assert [collect_ids(subset[name]) for name in ("film_work", "genre", "person")] == [
        ["f4", "f6"],
        ["g1"],
        ["p4"],
    ]


def test_changed_person_without_films_loads_nothing(spark, derby, sync):
    sync.state.save(Cursor(day(5)))
    derby.insert("person", ("p5", "Di Fox", day(9)))
    assert sync.poll_database(spark, derby.database) is None


def test_next_poll_loads_edit_missed_by_inconsistent_snapshot(
    spark, derby, sync, monkeypatch
):
    """Simulate a film insert after the film scan, followed by a person update before the person scan."""
    original_snapshot = Database.snapshot

    def inconsistent_snapshot(*args):
        derby.execute(
            f"UPDATE content.person SET updated_at = {literal(day(8))} WHERE id = 'p3'"
        )
        result = original_snapshot(*args)
        derby.insert("film_work", ("f7", "In Between", None, None, day(7)))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(Database, "snapshot", inconsistent_snapshot)
        sync.poll_database(spark, derby.database)
    assert sync.state.load() == Cursor(day(5))
    assert collect_ids(sync.poll_database(spark, derby.database).documents) == [
        "f1",
        "f7",
    ]


def test_retries_only_connection_errors(spark, derby, sync, monkeypatch):
    delays, read_table = [], Database.read_table
    database = replace(derby.database, backoff=Backoff(sleep=delays.append))
    with pytest.raises(Exception, match="(?i)elsewhere"):
        sync.poll_database(spark, replace(database, schema="elsewhere"))
    assert not delays

    def flaky_read_table(*args):
        if len(delays) < 3:
            # Simulated failure, in the format Spark uses to report JDBC errors.
            raise RuntimeError(
                "Caused by: java.net.ConnectException: Connection refused"
            )
        return read_table(*args)

    monkeypatch.setattr(Database, "read_table", flaky_read_table)
    assert sync.poll_database(spark, database).n_loaded == 5
    assert delays == [0.2, 0.4, 0.8]
