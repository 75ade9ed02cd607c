import json
from collections import defaultdict
from pathlib import Path

from docloom.plans import bulk, streams
from docloom.sinks.bulk_files import BulkExport
from docloom.sinks.bulk_target import BulkTarget
from docloom.sinks.releases import read_published
from tests.naive import bulk as naive
from tests.support import assert_rows, collect_rows, settings_changed


def group_lines_by_request(data) -> dict[int, list[tuple[int, str | None]]]:
    requests = defaultdict(list)
    for line in sorted(
        data.rows("bulk_lines"), key=lambda line: (line["request_id"], line["line_no"])
    ):
        requests[line["request_id"]].append((line["line_no"], line["body"]))
    return requests


def get_exportable_documents(data) -> list[dict]:
    return [
        {field: film[field] for field in naive.FIELDS}
        for film in data.rows("loadable_documents")
    ]


def test_bulk_validate(spark, data):
    expected = [
        (line["request_id"], line["line_no"], naive.verdict(line["body"]))
        for line in data.rows("bulk_lines")
    ]
    assert_rows(bulk.bulk_validate(spark, data.dir), expected)


def test_writes_rejected_lines_with_body_to_separate_partition(
    spark, datasets, tmp_path
):
    data = datasets("awkward-1")
    bulk.bulk_validate(spark, data.dir, str(tmp_path))
    validated_lines = [
        (*line.values(), naive.verdict(line["body"]))
        for line in data.rows("bulk_lines")
    ]
    rejected_df = spark.read.parquet(str(next(tmp_path.glob("*/outcome=rejected"))))
    assert_rows(
        rejected_df,
        [
            line
            for line in validated_lines
            if line[-1] not in ("blank", "action", "accepted")
        ],
    )
    assert read_published(spark, str(tmp_path)).count() == len(validated_lines)


def test_bulk_load(spark, data):
    assert_rows(bulk.bulk_load(spark, data.dir), naive.load(data.rows("bulk_lines"))[0])


def test_bulk_load_is_idempotent_for_target_and_quarantine(spark, datasets, tmp_path):
    data = datasets("awkward-1")
    documents, outcomes = naive.load(data.rows("bulk_lines"))
    bulk.bulk_load(spark, data.dir, str(tmp_path))
    assert_rows(bulk.bulk_load(spark, data.dir, str(tmp_path)), documents)
    bodies = {
        (line["request_id"], line["line_no"]): line["body"]
        for line in data.rows("bulk_lines")
    }
    expected = [
        (request, line, bodies[request, line], reason)
        for request, line, reason, key in outcomes
        if key is None
    ]
    assert_rows(BulkTarget(spark, str(tmp_path)).quarantine(), expected)


def test_stream_bulk_load(spark, data, tmp_path):
    documents, outcomes = naive.load(data.rows("bulk_lines"))
    assert_rows(streams.stream_bulk_load(spark, data.dir, str(tmp_path)), outcomes)
    assert_rows(BulkTarget(spark, str(tmp_path / "movies")).documents(), documents)


def get_expected_pairing(action: tuple[int, str] | None) -> tuple:
    if action is None:
        return "no_action", None, None, None
    metadata = (naive.parse(action[1]) or {}).get("index")
    if not isinstance(metadata, dict):
        return "bad_action", action[0], None, None
    index_and_id = (
        metadata[key] if isinstance(metadata.get(key), str) else None
        for key in ("_index", "_id")
    )
    return "paired", action[0], *index_and_id


def test_bulk_action_pairs(spark, data):
    expected = {}
    for request, lines in group_lines_by_request(data).items():
        action = None
        for line_no, body in lines:
            if naive.verdict(body) == "action":
                action = (line_no, body)
                expected[request, line_no] = ("no_document", None, None, None)
            elif naive.verdict(body) != "blank":
                expected[request, line_no] = get_expected_pairing(action)
                expected.pop((request, action and action[0]), None)
                action = None
    assert_rows(
        bulk.bulk_action_pairs(spark, data.dir),
        [(*key, *value) for key, value in expected.items()],
    )


def test_bulk_request_report(spark, data):
    first_request_by_payload, expected = {}, []
    for request, lines in group_lines_by_request(data).items():
        verdicts = [(line_no, naive.verdict(body)) for line_no, body in lines]
        documents = [line for line in verdicts if line[1] not in ("blank", "action")]
        rejected = [line for line in documents if line[1] != "accepted"]
        original_request = first_request_by_payload.setdefault(
            tuple(body for _, body in lines), request
        )
        first_rejected = rejected[0] if rejected else (None, None)
        resend_of = None if original_request == request else original_request
        expected.append(
            (
                request,
                len(documents),
                len(rejected),
                not rejected,
                *first_rejected,
                resend_of,
            )
        )
    assert_rows(bulk.bulk_request_report(spark, data.dir), expected)


def test_unknown_field_census(spark, data):
    request_ids_by_field = defaultdict(list)
    for line in data.rows("bulk_lines"):
        if naive.verdict(line["body"]) == "unknown_field":
            for field in naive.unknown_fields(naive.parse(line["body"])):
                request_ids_by_field[field].append(line["request_id"])
    expected = [
        (*field, len(ids), len(set(ids)), min(ids))
        for field, ids in request_ids_by_field.items()
    ]
    assert_rows(bulk.unknown_field_census(spark, data.dir), expected)


def test_bulk_export(spark, data):
    pairs = collect_rows(bulk.bulk_export(spark, data.dir))
    assert_rows(
        [[pair[field] for field in naive.FIELDS] for pair in pairs],
        get_exportable_documents(data),
    )
    for pair in pairs:
        quoted_id = json.dumps(pair["id"], ensure_ascii=False)
        assert (
            pair["action_line"]
            == '{"index":{"_index":"movies","_id":' + quoted_id + "}}"
        )
        assert json.loads(pair["document_line"]) == {
            field: pair[field] for field in naive.FIELDS
        }


def test_exported_files_contain_complete_pairs_and_are_replaced_on_rerun(
    spark, datasets, tmp_path
):
    data = datasets("awkward-1")
    bulk.bulk_export(spark, datasets("awkward-2").dir, str(tmp_path))
    small_file_settings = {
        "spark.sql.files.maxRecordsPerFile": "51",
        "spark.sql.files.maxPartitionBytes": "3001",
    }
    with settings_changed(spark, small_file_settings):
        assert_rows(
            bulk.bulk_export(spark, data.dir, str(tmp_path)).select(*naive.FIELDS),
            get_exportable_documents(data),
        )

    for file in Path(tmp_path).glob("*/part=requests/*.txt"):
        *lines, trailing_bytes = file.read_bytes().split(b"\n")
        assert trailing_bytes == b"" and len(lines) % 2 == 0
        records = list(map(json.loads, lines))
        assert [action["index"]["_id"] for action in records[::2]] == [
            document["id"] for document in records[1::2]
        ]
    rejected_ids = {film["id"] for film in data.rows("dated_documents")} - {
        film["id"] for film in get_exportable_documents(data)
    }
    quarantine_df = BulkExport(spark, str(tmp_path)).quarantine()
    assert_rows(
        quarantine_df.select("id", "reason"),
        [(film_id, "bad_rating") for film_id in rejected_ids],
    )
