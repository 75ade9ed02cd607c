"""Test the search server client against synthetic responses. No real server is contacted."""

import io
import json
import urllib.error
import urllib.request
from pathlib import Path

import pyarrow as pa
import pytest

from docloom.jobs.sync import SearchServerSink, Sync
from docloom.model import TYPES_WITH_DIRECTORS
from docloom.plans.bulk import search_server_delivery
from docloom.retry import Backoff, ServerUnavailable
from docloom.sinks import search_server
from docloom.sinks.releases import Releases
from docloom.sinks.search_server import (
    DeliveryError,
    HttpTransport,
    SearchServer,
    build_index_definition,
)
from docloom.streaming.sync import ContinuousSync
from tests.support import assert_rows, day, write_rows


class ScriptedTransport:
    """Fake transport that returns or raises canned responses in order, recording requests and backoff delays."""

    def __init__(self, *responses):
        self.answers = list(responses)
        self.requests = []
        self.waits = []

    def __call__(self, method: str, path: str, body: bytes | None) -> tuple[int, bytes]:
        self.requests.append((method, path, body))
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    def server(self, **settings) -> SearchServer:
        return SearchServer(
            self, backoff=Backoff(retries=3, sleep=self.waits.append), **settings
        )

    def send(self, ids: str, **settings) -> list[tuple]:
        entries = pa.record_batch(
            {"id": list(ids), "entry": [f"action\n{doc_id}".encode() for doc_id in ids]}
        )
        results = pa.Table.from_batches(
            self.server(**settings).send([entries])
        ).to_pylist()
        return [
            (result["id"], result["status"], result["n_attempts"]) for result in results
        ]

    def sent(self) -> list[str]:
        return ["".join(body.decode().splitlines()[1::2]) for *_, body in self.requests]


def items(*statuses: int) -> tuple[int, bytes]:
    return (
        200,
        json.dumps(
            {"items": [{"index": {"status": status}} for status in statuses]}
        ).encode(),
    )


def test_index_has_strict_mapping_and_applies_english_filters_before_russian():
    definition = build_index_definition()
    text = {"type": "text", "analyzer": "ru_en"}
    person = {
        "type": "nested",
        "dynamic": "strict",
        "properties": {"id": {"type": "keyword"}, "name": text},
    }
    fields = dict.fromkeys(
        ["description", "director", "actors_names", "writers_names"], text
    )
    fields |= dict.fromkeys(["id", "genre"], {"type": "keyword"}) | dict.fromkeys(
        ["actors", "writers"], person
    )
    fields |= {
        "imdb_rating": {"type": "float"},
        "title": {**text, "fields": {"raw": {"type": "keyword"}}},
    }
    assert definition["mappings"] == {"dynamic": "strict", "properties": fields}
    assert build_index_definition(TYPES_WITH_DIRECTORS)["mappings"][
        "properties"
    ] == fields | {"directors": person}
    filters = definition["settings"]["analysis"]["analyzer"]["ru_en"]["filter"]
    assert [name.partition("_")[0] for name in filters] == [
        "lowercase",
        *["english"] * 3,
        *["russian"] * 2,
    ]


def test_create_index_retries_until_server_is_available():
    transport = ScriptedTransport(
        ConnectionRefusedError(), (503, b""), (404, b""), (200, b"{}")
    )
    assert transport.server().create_index()
    assert transport.waits == [0.2, 0.4]
    assert transport.requests[-1] == (
        "PUT",
        "/movies",
        json.dumps(build_index_definition()).encode(),
    )


def test_create_index_skips_existing_index_and_raises_on_rejection():
    assert not ScriptedTransport((200, b"")).server().create_index()
    assert (
        not ScriptedTransport((404, b""), (400, b"resource_already_exists_exception"))
        .server()
        .create_index()
    )
    with pytest.raises(DeliveryError, match="unknown analyzer"):
        ScriptedTransport(
            (404, b""), (400, b"unknown analyzer")
        ).server().create_index()


def test_retries_only_documents_with_transient_failures():
    transport = ScriptedTransport(
        ConnectionResetError(), items(201, 429, 400), items(201), items(200)
    )
    assert transport.send("abcd", request_size=3) == [
        ("a", 201, 2),
        ("b", 201, 3),
        ("c", 400, 2),
        ("d", 200, 1),
    ]
    assert transport.sent() == ["abc", "abc", "b", "d"]
    assert transport.waits == [0.2, 0.4]


def test_splits_requests_at_byte_limit(monkeypatch):
    monkeypatch.setattr(search_server, "MAX_REQUEST_BYTES", 20)
    transport = ScriptedTransport(items(201, 201), items(201))
    transport.send("abc")
    assert transport.sent() == ["ab", "c"]


def test_bisects_oversized_request_down_to_single_document():
    too_large = (413, b"")
    transport = ScriptedTransport(
        too_large, items(201, 201), too_large, too_large, items(201)
    )
    assert transport.send("abcd") == [
        ("a", 201, 2),
        ("b", 201, 2),
        ("c", 413, 3),
        ("d", 201, 3),
    ]
    assert transport.sent() == ["abcd", "ab", "cd", "c", "d"]


@pytest.mark.parametrize(
    ("status", "error"),
    [
        (403, "cluster_block_exception"),
        (404, "index_not_found_exception"),
        (400, "index_closed_exception"),
    ],
)
def test_index_level_error_raises_instead_of_rejecting_document(status, error):
    response = {"items": [{"index": {"status": status, "error": {"type": error}}}]}
    with pytest.raises(DeliveryError, match=error):
        ScriptedTransport((200, json.dumps(response).encode())).send("a")


def test_raises_on_exhausted_retries_or_non_retryable_error():
    with pytest.raises(ServerUnavailable):
        ScriptedTransport(*[(503, b"")] * 4).send("a")
    with pytest.raises(DeliveryError, match="401"):
        ScriptedTransport((401, b"")).send("a")


def test_http_transport_returns_error_responses_and_raises_on_connection_failure(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        assert request.full_url == "http://a.invalid/_bulk"
        assert request.get_header("Content-type") == "application/x-ndjson"
        raise failures.pop()

    failures = [
        urllib.error.URLError("no route"),
        urllib.error.HTTPError("", 429, "", None, io.BytesIO(b"busy")),
    ]
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("http://a.invalid/")
    assert transport("POST", "/_bulk", b"") == (429, b"busy")
    with pytest.raises(ServerUnavailable, match="no route"):
        transport("POST", "/_bulk", b"")


def test_delivery_without_server_stores_requests_and_reports_unsent(
    spark, data, tmp_path
):
    ids = sorted(film["id"] for film in data.rows("loadable_documents"))
    results_df = search_server_delivery(spark, data.dir, out_dir=str(tmp_path))
    assert_rows(
        results_df.drop("n_bytes"),
        [(doc_id, None, None, 0, "unsent") for doc_id in ids],
    )

    release_dir = Releases(spark, str(tmp_path)).current()
    bodies = [
        row.body.splitlines()
        for row in spark.read.parquet(f"{release_dir}/requests").collect()
    ]
    assert (
        sorted(json.loads(line)["id"] for body in bodies for line in body[1::2]) == ids
    )
    assert (
        json.loads(Path(release_dir, "index.json").read_text())
        == build_index_definition()
    )


def test_cursor_advances_only_after_delivery_and_rejected_documents_can_be_resent(
    spark, six_films, tmp_path
):
    def make_sync(response_fn) -> Sync:
        def transport(method, path, body):
            ids = [json.loads(line)["id"] for line in (body or b"").splitlines()[1::2]]
            return (
                200,
                json.dumps(
                    {"items": [{"index": response_fn(doc_id)} for doc_id in ids]}
                ).encode(),
            )

        sink = SearchServerSink(
            SearchServer(transport, backoff=Backoff(retries=0)),
            str(tmp_path / "refused"),
        )
        return Sync.under(spark, str(tmp_path), forward=sink)

    throttled_sync = make_sync(lambda _: {"status": 429})
    with pytest.raises(ServerUnavailable):
        throttled_sync.poll(six_films())
    with pytest.raises(
        Exception,
        match="the index takes no documents",
        check=lambda e: not isinstance(e, OSError),
    ):
        make_sync(lambda _: {"status": 403, "error": "blocked"}).poll(six_films())
    assert throttled_sync.state.load() is None

    sync = make_sync(
        lambda doc_id: (
            {"status": 400, "error": "too spooky"}
            if doc_id == "f4"
            else {"status": 201}
        )
    )
    sync.poll(six_films())
    assert sync.state.load() is not None
    assert_rows(sync.forward.refused(spark), [("f4", 400, '"too spooky"')])

    make_sync(lambda doc_id: {"status": 201 if doc_id == "f4" else 403}).resend(
        six_films(), sync.forward.refused(spark)
    )
    assert sync.forward.refused(spark).isEmpty()


@pytest.fixture
def mirror(tmp_path):
    """Return a sink backed by a fake index, and the directory where that index stores one file per document."""
    index_dir = tmp_path / "index"
    index_dir.mkdir()

    def transport(method, path, body):
        lines = iter((body or b"").splitlines())
        results = []
        for line in lines:
            ((action, metadata),) = json.loads(line).items()
            if action == "index":
                (index_dir / metadata["_id"]).write_bytes(next(lines))
            else:
                (index_dir / metadata["_id"]).unlink(missing_ok=True)
            results.append({action: {"status": 200}})
        return 200, json.dumps({"items": results}).encode()

    return (
        SearchServerSink(
            SearchServer(transport, connections=2), str(tmp_path / "refused")
        ),
        index_dir,
    )


def read_titles(index_dir) -> dict[str, str]:
    return {
        file.name: json.loads(file.read_bytes())["title"]
        for file in index_dir.iterdir()
    }


def test_repair_propagates_to_server(spark, six_films, mirror, tmp_path):
    sink, index_dir = mirror
    sync = Sync.at(
        spark, str(tmp_path / "movies"), str(tmp_path / "state"), forward=sink
    )
    sync.poll(six_films())
    sync.repair(
        six_films(
            film_work=[
                ("f2", "Together", None, None, day(2)),
                ("f4", "Loud", None, 1e99, day(4)),
            ]
        )
    )
    assert read_titles(index_dir) == {"f2": "Together"}


def test_streaming_sync_propagates_to_server(spark, six_films, mirror, tmp_path):
    sink, index_dir = mirror
    edits = [
        (1, day(9), "film_work", "delete", "f1", *[None] * 6),
        (
            2,
            day(9),
            "film_work",
            "update",
            "f3",
            None,
            None,
            "Renamed",
            None,
            None,
            day(9),
        ),
    ]
    write_rows(tmp_path / "inbox/1.parquet", "catalog_edits", edits)
    ContinuousSync(spark, str(tmp_path / "job"), six_films(), sink).drain(
        str(tmp_path / "inbox")
    )
    assert read_titles(index_dir) == {
        "f2": "Alone",
        "f3": "Renamed",
        "f4": "Ghost",
        "f6": "Backstage",
    }
