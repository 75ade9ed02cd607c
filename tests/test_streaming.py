"""Streaming results do not depend on micro-batch boundaries or on where a query crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from docloom.plans.streams import JOBS, open_job, stream_edit_landing
from docloom.sinks import batches
from docloom.streaming.sync import ContinuousSync
from tests.support import assert_rows, day, collect_ids, collect_rows, write_rows


@pytest.mark.parametrize("name", JOBS)
def test_micro_batches_with_crash_recovery_match_single_batch(
    spark, datasets, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(batches, "MOST_BATCHES", 2)
    data = datasets("awkward-1")
    job_cls = JOBS[name]
    input_dir = tmp_path / "inbox"
    rows = [tuple(row.values()) for row in data.rows(job_cls.source)]
    for part in range(4):
        write_rows(input_dir / f"{part}.parquet", job_cls.source, rows[part::4])
    single_batch_job = open_job(job_cls, spark, data.dir, str(tmp_path / "at once"))
    single_batch_job.drain(str(input_dir))

    crashing_job = open_job(job_cls, spark, data.dir, str(tmp_path / "bit by bit"))

    def crash_after_writing(batch, token: str) -> None:
        job_cls.process(crashing_job, batch, token)
        assert not token.endswith("1"), "planned crash"

    crashing_job.process = crash_after_writing
    with pytest.raises(StreamingQueryException, match="planned crash"):
        crashing_job.drain(str(input_dir), max_files=1)
    restarted_job = open_job(job_cls, spark, data.dir, crashing_job.path)
    restarted_job.drain(str(input_dir), max_files=1)
    assert_rows(restarted_job.result(), collect_rows(single_batch_job.result()))


def test_running_sync_processes_new_edits(spark, six_films, tmp_path):
    job = ContinuousSync(spark, str(tmp_path / "job"), six_films())
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(job.read(str(input_dir)), follow=True)
    try:
        write_rows(
            tmp_path / "edit",
            "catalog_edits",
            [(1, day(9), "film_work", "delete", "f1", *[None] * 6)],
        )
        (tmp_path / "edit").rename(input_dir / "edit.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_ids(job.result()) == ["f2", "f3", "f4", "f6"]


def test_query_resumes_from_checkpoint_and_ingests_new_files(spark, tmp_path):
    def ingest_and_get_ids() -> list[int]:
        return sorted(
            row.edit_id
            for row in stream_edit_landing(
                spark, str(tmp_path), str(tmp_path / "job")
            ).collect()
        )

    for edit_id in (1, 2):
        edit = (edit_id, day(9), "film_work", "delete", "f1", *[None] * 6)
        write_rows(
            tmp_path / f"catalog_edits.parquet/{edit_id}.parquet",
            "catalog_edits",
            [edit],
        )
        assert ingest_and_get_ids() == ingest_and_get_ids() == [*range(1, edit_id + 1)]
