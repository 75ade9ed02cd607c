from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from docloom.files import Journal, SharedPath
from docloom.scratch import materialize, scratch_scope
from docloom.sinks import batches
from docloom.sinks.batches import BatchTable
from docloom.sinks.releases import Releases, publish, read_published
from docloom.sources.tables import SchemaError


def test_journal_returns_latest_record_at_any_length(spark, tmp_path):
    for length in range(1, 20):
        Journal(spark, str(tmp_path)).append({"length": length})
        assert Journal(spark, str(tmp_path)).newest() == {"length": length}


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    record_path = SharedPath(spark, str(tmp_path / "record"))
    record_path.create_text("first")
    with pytest.raises(FileExistsError):
        record_path.create_text("second")
    assert record_path.read_text() == "first"


def test_batch_is_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), {"id": "bigint"})
    staged = table.stage(spark.range(3))
    assert table.read().isEmpty()
    table.commit(staged)
    assert table.read().count() == 3
    with pytest.raises(SchemaError):
        table.append(spark.range(3).withColumn("extra", lit(1)))


def test_compaction_preserves_sum_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_BATCHES", 2)
    table = BatchTable(
        spark,
        str(tmp_path),
        {"id": "bigint"},
        lambda df: df.agg(F.sum("id").alias("id")),
    )
    for batch_id in sorted([*range(10), 2, 5]):
        table.withdraw(str(batch_id))
        table.compact_if_due()
        table.append(spark.range(batch_id, batch_id + 1), str(batch_id))
    assert table.merged().first().id == sum(range(10))
    assert len(table.batches()) == 3


def test_read_requires_only_latest_commit_record(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), {"id": "bigint"})
    for batch_id in range(2):
        table.append(spark.range(batch_id, batch_id + 1))
    *older_commits, latest_commit = sorted((tmp_path / "_commits").glob("*.json"))
    for commit in older_commits:
        commit.unlink()
    assert table.read().count() == 2
    latest_commit.unlink()
    with pytest.raises(FileNotFoundError, match="no commit record"):
        table.read()


def test_failed_release_preserves_current_release(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(KeyError), Releases(spark, str(tmp_path)).new() as release_dir:
        spark.range(2).write.parquet(release_dir)
        raise KeyError
    assert read_published(spark, str(tmp_path)).count() == 1
    assert not Path(release_dir).exists()


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1), "test").inputFiles()[0].removeprefix("file:")
        )

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_file = write_scratch_file()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()
