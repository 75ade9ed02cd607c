"""Write documents to a search server through its HTTP bulk API, in parallel from all executors."""

import http.client
import json
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from docloom import retry
from docloom.files import SharedPath
from docloom.model import (
    DOCUMENT_TYPES,
    INDEX_NAME,
    KEYWORD_FIELDS,
    NUMERIC_FIELDS,
    PAGE_SIZE,
    PEOPLE_TYPE,
    PERSON_FIELDS,
    RAW_SUFFIX,
    get_document_types,
)
from docloom.operators.bulk import action_line, build_bulk_entry
from docloom.scratch import materialize, write_table

# Pickle the client by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(retry)

# Sends (method, path, body) and returns the response status and body.
Transport = Callable[[str, str, bytes | None], tuple[int, bytes]]

MAX_REQUEST_BYTES = 10 * 1024 * 1024
TRANSIENT_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
BAD_REQUEST, NOT_FOUND, TOO_LARGE = 400, 404, 413

# Index-level errors that the server reports as a per-document bad request.
INDEX_ERRORS = (
    "index_closed_exception",
    "invalid_index_name_exception",
    "no write index",
    "maximum shards open",
)

# Index settings: the refresh interval and the analysis chain for English and Russian text.
ANALYZER = "ru_en"
TOKEN_FILTERS = {
    "english_stop": {"type": "stop", "stopwords": "_english_"},
    "english_stemmer": {"type": "stemmer", "language": "english"},
    "english_possessive_stemmer": {"type": "stemmer", "language": "possessive_english"},
    "russian_stop": {"type": "stop", "stopwords": "_russian_"},
    "russian_stemmer": {"type": "stemmer", "language": "russian"},
}
REFRESH_INTERVAL = "1s"

RECEIPT_SCHEMA = pa.schema(
    {
        "id": pa.string(),
        "status": pa.int32(),
        "error": pa.string(),
        "n_attempts": pa.int32(),
        "n_bytes": pa.int64(),
    }
)
RECEIPT_DDL = "id string, status int, error string, n_attempts int, n_bytes bigint"


class DeliveryError(RuntimeError):
    """Raised when the server rejects a request with a non-retryable error."""


def _build_field_mapping(name: str, data_type: str = "string") -> dict:
    if data_type == PEOPLE_TYPE:
        properties = {
            subfield: _build_field_mapping(subfield) for subfield in PERSON_FIELDS
        }
        return {"type": "nested", "dynamic": "strict", "properties": properties}
    if name in NUMERIC_FIELDS:
        return {"type": "float"}
    if name in KEYWORD_FIELDS:
        return {"type": "keyword"}
    raw_subfield = (
        {"fields": {"raw": {"type": "keyword"}}}
        if name + RAW_SUFFIX in KEYWORD_FIELDS
        else {}
    )
    return {"type": "text", "analyzer": ANALYZER, **raw_subfield}


def build_index_definition(fields: Mapping[str, str] = DOCUMENT_TYPES) -> dict:
    """Build the create-index request body from the same field lists as the stored index tables."""
    analyzer_config = {"tokenizer": "standard", "filter": ["lowercase", *TOKEN_FILTERS]}
    analysis = {"filter": TOKEN_FILTERS, "analyzer": {ANALYZER: analyzer_config}}
    return {
        "settings": {"refresh_interval": REFRESH_INTERVAL, "analysis": analysis},
        "mappings": {
            "dynamic": "strict",
            "properties": {
                name: _build_field_mapping(name, fields[name]) for name in fields
            },
        },
    }


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for the server at ``url``. Pass any credentials in ``headers``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 60.0

    def __call__(self, method: str, path: str, body: bytes | None) -> tuple[int, bytes]:
        content_type = (
            "application/x-ndjson" if path.endswith("_bulk") else "application/json"
        )
        headers = {"Content-Type": content_type, **self.headers}
        request = urllib.request.Request(
            self.url.rstrip("/") + path, body, headers, method=method
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, error.read()
        except (OSError, http.client.HTTPException) as error:
            raise retry.ServerUnavailable(f"{method} {path} failed: {error}") from error


def _chunk_requests(
    batches: Iterable[pa.RecordBatch], request_size: int
) -> Iterator[list[dict]]:
    """Split one partition's ``(id, entry)`` rows into chunks bounded by row count and byte size."""
    chunk, chunk_bytes = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            row.update(n_bytes=len(row["entry"]) + 1, n_attempts=0, status=None)
            if chunk and (
                len(chunk) == request_size
                or chunk_bytes + row["n_bytes"] > MAX_REQUEST_BYTES
            ):
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append(row)
            chunk_bytes += row["n_bytes"]
    if chunk:
        yield chunk


def _build_request_body(rows: list[dict]) -> bytes:
    return b"".join(row["entry"] + b"\n" for row in rows)


def _get_document_error(action: str, outcome: dict) -> str | None:
    """Return a bulk item's error, or None on success. Raise on non-retryable errors not caused by the document."""
    status = outcome["status"]
    if status < 300 or (action, status, "error" in outcome) == (
        "delete",
        NOT_FOUND,
        False,
    ):
        return None
    error = json.dumps(outcome.get("error", f"status {status}"))
    if status not in {BAD_REQUEST, TOO_LARGE, *TRANSIENT_STATUSES} or any(
        pattern in error for pattern in INDEX_ERRORS
    ):
        raise DeliveryError(
            f"the index takes no documents: status {status}, {error[:500]}"
        )
    return error


@dataclass(frozen=True)
class SearchServer:
    """Client for one search index. Writes are keyed by document id, so task and request retries are idempotent.

    ``connections`` limits how many tasks send concurrently. By default, the cluster's full parallelism is used.
    """

    transport: Transport
    index: str = INDEX_NAME
    backoff: retry.Backoff = retry.Backoff()
    request_size: int = PAGE_SIZE
    connections: int | None = None

    def create_index(self, fields: Mapping[str, str] = DOCUMENT_TYPES) -> bool:
        """Create the index if it does not exist. Return whether this call created it."""

        def create_if_missing() -> bool:
            if self._request("HEAD", f"/{self.index}", None, tolerated=404)[0] != 404:
                return False
            status, response = self._request(
                "PUT",
                f"/{self.index}",
                json.dumps(build_index_definition(fields)).encode(),
                400,
            )
            if status == 400 and b"resource_already_exists_exception" not in response:
                raise DeliveryError(
                    f"could not create index {self.index}: {response[:500]!r}"
                )
            return status != 400

        return self.backoff.call(create_if_missing)

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send one partition's ``(id, entry)`` rows in size-limited bulk requests and yield their receipts."""
        for rows in _chunk_requests(batches, self.request_size):
            self.backoff.call(partial(self._send_open, rows))
            yield pa.RecordBatch.from_pylist(rows, RECEIPT_SCHEMA)

    def _request(
        self, method: str, path: str, body: bytes | None, tolerated: int = 200
    ) -> tuple[int, bytes]:
        status, response = self.transport(method, path, body)
        if status in TRANSIENT_STATUSES:
            raise retry.ServerUnavailable(f"{method} {path} gave status {status}")
        if status >= 300 and status != tolerated:
            raise DeliveryError(
                f"{method} {path} gave status {status}: {response[:500]!r}"
            )
        return status, response

    def _send_open(self, rows: list[dict]) -> None:
        """Send the rows that have no final status yet, and update each in place with its status and error.

        Oversized requests are split in half recursively. A single document that is still too large is rejected.
        """
        pending = [
            row
            for row in rows
            if row["status"] is None or row["status"] in TRANSIENT_STATUSES
        ]
        for row in pending:
            row["n_attempts"] += 1
        status, response = self._request(
            "POST", "/_bulk", _build_request_body(pending), tolerated=TOO_LARGE
        )
        if status != TOO_LARGE:
            for row, item in zip(pending, json.loads(response)["items"], strict=True):
                ((action, outcome),) = item.items()
                row.update(
                    status=outcome["status"], error=_get_document_error(action, outcome)
                )
        elif len(pending) == 1:
            pending[0].update(
                status=status,
                error=json.dumps("the document is larger than any request may be"),
            )
        else:
            self._send_open(pending[: len(pending) // 2])
            self._send_open(pending[len(pending) // 2 :])
        if any(row["status"] in TRANSIENT_STATUSES for row in pending):
            raise retry.ServerUnavailable(
                "the server turned away part of a bulk request"
            )


def _build_bulk_entries(documents: DataFrame, index: str) -> DataFrame:
    entry = build_bulk_entry(index, tuple(get_document_types(documents.columns)))
    return documents.select("id", entry.cast("binary").alias("entry"))


def deliver(
    documents: DataFrame, server: SearchServer, removed: DataFrame | None = None
) -> DataFrame:
    """Index the documents, delete each ``id`` in ``removed``, and return one materialized receipt per operation.

    A receipt holds the status, error, attempt count and size. Document-level errors do not block other documents.
    Index- and cluster-level errors raise an exception, and an outage raises ``ServerUnavailable``.
    """
    entries = _build_bulk_entries(documents, server.index)
    if removed is not None:
        entries = entries.union(
            removed.select("id", action_line(server.index, "delete").cast("binary"))
        )
    if server.connections is not None:
        entries = entries.repartition(server.connections, "id")
    try:
        return materialize(entries.mapInArrow(server.send, RECEIPT_DDL), "receipts")
    except (Py4JJavaError, PythonException) as error:
        # Task exceptions reach the driver as text, so match on the class name.
        if f"{retry.ServerUnavailable.__name__}: " in str(error):
            raise retry.ServerUnavailable(
                "the search server stayed unavailable"
            ) from error
        raise


def store_requests(
    documents: DataFrame, folder: str, index: str = INDEX_NAME
) -> DataFrame:
    """Dry-run a delivery by writing ``index.json`` and a ``requests`` table with each request's ``body``.

    Nothing is sent, so the returned receipts have a null status and zero attempts.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunk_requests(batches, PAGE_SIZE):
            receipts = pa.array([rows], pa.list_(pa.struct(RECEIPT_SCHEMA)))
            yield pa.record_batch(
                {"receipts": receipts, "body": [_build_request_body(rows)]}
            )

    definition = build_index_definition(get_document_types(documents.columns))
    SharedPath(documents.sparkSession, f"{folder}/index.json").create_text(
        json.dumps(definition)
    )
    requests = _build_bulk_entries(documents, index).mapInArrow(
        build_requests, f"receipts array<struct<{RECEIPT_DDL}>>, body binary"
    )
    return write_table(requests, f"{folder}/requests").select(inline("receipts"))
