import pytest

from docloom.cli import main
from docloom.plans import all_queries
from docloom.sinks.target import DocumentTarget
from tests.six_films import IN_CHANGE_ORDER, SIX_FILMS
from tests.support import Dataset, day, collect_ids, write_rows


@pytest.fixture
def docloom(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temp directory. Input tables are in ``@/data``."""
    searches = [(1, "match", "title", "ВОЙНА", None, None, None)]
    Dataset.write(tmp_path / "data", **SIX_FILMS, saved_searches=searches)
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys() and all(descriptions.values())


def test_run(spark, docloom, tmp_path):
    docloom("run genre_documents --data @/data --output @/out")
    assert collect_ids(spark.read.parquet(str(tmp_path / "out"))) == ["g1", "g2"]


def test_sync_repair_and_compact(spark, docloom, tmp_path):
    target = DocumentTarget(spark, str(tmp_path / "movies"))
    (tmp_path / "old.json").write_text('{"last_record_date": "02.01.2021"}')
    docloom(
        "sync --source @/data --target @/movies --state @/state --adopt-state @/old.json --limit 2 --look-back 60"
    )
    assert collect_ids(target.documents()) == IN_CHANGE_ORDER[1:3]
    docloom("repair --source @/data --target @/movies --state @/state")
    docloom("resend --source @/data --target @/movies --state @/state")
    docloom("compact --target @/movies")
    assert collect_ids(target.documents()) == sorted(IN_CHANGE_ORDER)
    assert len(target.table.batches()) == 1


def test_index_and_search(spark, docloom, tmp_path):
    docloom("index --data @/data --index @/index")
    write_rows(
        tmp_path / "data/film_work.parquet",
        "film_work",
        [("f7", "Войны", None, None, day(9))],
    )
    docloom("index --data @/data --index @/index --update")
    docloom("search --data @/data --index @/index --output @/out")
    assert collect_ids(spark.read.parquet(str(tmp_path / "out"))) == ["f3", "f7"]


def test_stream(spark, docloom, tmp_path):
    write_rows(
        tmp_path / "inbox/1.parquet",
        "catalog_edits",
        [(1, day(9), "genre", "delete", "g2", *[None] * 6)],
    )
    docloom(
        "stream touched-films --data @/data --inbox @/inbox --home @/queue --output @/out"
    )
    assert collect_ids(spark.read.parquet(str(tmp_path / "out"))) == ["f1", "f3"]
