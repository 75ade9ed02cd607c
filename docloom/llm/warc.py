"""Read and write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record.

All headers are derived from the page itself, so the same input always produces byte-identical files.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from docloom.llm.batches import PIECE_BYTES, pieces
from docloom.llm.corpus import text_or_empty
from docloom.llm.shards import (
    FILE_ENTRY_SCHEMA,
    KeyRanges,
    ShardFile,
    prepare_output_folder,
    commit,
    read_committed_files,
    chunk_by_size,
)
from docloom.operators.joins import lookup_join
from docloom.scratch import materialize, scratch_scope

# The file size that the standard recommends.
FILE_BYTES = 10**9

# Estimated header size per record, used to balance the workload.
HEADER_BYTES = 500

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholders for required WARC fields that a page may be missing.
PLACEHOLDER_URL = "urn:docloom:no-url"
PLACEHOLDER_DATE = datetime(1970, 1, 1, tzinfo=UTC)

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _make_record_id(page_id: int | None, sha1: bytes, duplicate_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1.hex()}/{duplicate_index}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL is a valid header value."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _build_record(page: dict, duplicate_index: int, date: str) -> bytes:
    """Build a page's compressed record. ``duplicate_index`` counts the earlier rows with the same id and payload."""
    original = page["original"]
    is_revisit = original is not None and (
        duplicate_index > 0 or original["page_id"] != page["page_id"]
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["sha1"], duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], page["sha1"], 0),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _serialize_headers("WARC/1.1", fields) + block + b"\r\n\r\n",
        wbits=16 + zlib.MAX_WBITS,
    )


def _records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[bytes]:
    pages = (page for chunk in pieces(batches, "payload") for page in chunk.to_pylist())
    for _, group in groupby(pages, itemgetter("page_id", "sha1")):
        yield from (
            _build_record(page, duplicate_index, date)
            for duplicate_index, page in enumerate(group)
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = FILE_BYTES,
    least_revisit_bytes: int = 0,
    captured_at: datetime = PLACEHOLDER_DATE,
    n_shards: int | None = None,
) -> DataFrame:
    """Write ``(page_id, url, html)`` to ``folder``, one WARC record per row, and return the file manifest.

    Records are globally sorted by ``page_id``. Files roll over before exceeding ``file_bytes`` compressed, unless
    they hold a single record. Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the
    highest id is a ``response``, and the others are ``revisit`` records, whose payload is not sorted or stored.

    Null html becomes an empty payload, a null or empty URL is read back as null, and null ids sort first. Duplicate
    rows of a response become revisits of it. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    uri = prepare_output_folder(spark, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        for file_index, records in chunk_by_size(
            _records(chain([first_batch], batches), date), len, file_bytes
        ):
            with ShardFile(
                uri, first_batch["shard"][0].as_py(), file_index, ".warc.gz"
            ) as file:
                for n_records, record in enumerate(records, 1):
                    file.write(record)
            yield file.entry(n_records=n_records)

    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        unhex(F.sha1(payload)).alias("sha1"),
        length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    with scratch_scope(spark):
        digests = materialize(rows.drop("payload"), "digests")
        by_digest = digests.where(col("payload_bytes") >= least_revisit_bytes).groupBy(
            "sha1"
        )
        originals = by_digest.agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
        )
        duplicated = materialize(originals.where(col("n") > 1).drop("n"), "originals")
        needs_payload = col("original").isNull() | col("original.page_id").eqNullSafe(
            col("page_id")
        )
        records = lookup_join(rows, duplicated, "sha1", "left", keys_like=digests)
        records = records.withColumn(
            "payload", when(needs_payload, col("payload")).otherwise(lit(b""))
        )
        ranges = KeyRanges.of(
            digests, "page_id", col("payload_bytes") + HEADER_BYTES, n_shards
        )
        shards = ranges.sort(records, "sha1", desc("url"))
        return commit(
            shards.mapInArrow(write_shard, f"{FILE_ENTRY_SCHEMA}, n_records bigint"),
            folder,
        )


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Skip the start line and parse headers up to the next blank line. Return None at the end of the stream."""
    if not stream.readline():
        return None
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(line.split(": ", 1) for line in lines)


def _parse_records(stream: BinaryIO, file_name: str) -> Iterator[dict]:
    def get_int_field(field: str) -> int | None:
        return int(fields[field]) if field in fields else None

    while (fields := _read_headers(stream)) is not None:
        block = io.BytesIO(stream.read(get_int_field("Content-Length")))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _digest(block.getvalue()) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"record {fields['WARC-Record-ID']} of {file_name} is damaged"
            )
        http_headers = _read_headers(block)
        payload = block.read() if fields["WARC-Type"] == "response" else None
        digest = fields["WARC-Payload-Digest"] if payload is None else _digest(payload)
        yield {
            "page_id": get_int_field("Page-ID"),
            "url": (
                None
                if fields["WARC-Target-URI"] == PLACEHOLDER_URL
                else fields["WARC-Target-URI"]
            ),
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "refers_to": get_int_field("Refers-To-Page-ID"),
            "payload_bytes": (
                int(http_headers["Content-Length"]) if payload is None else len(payload)
            ),
            "payload_digest": digest.removeprefix("sha1:"),
            "payload": payload,
            "file": file_name,
        }


def _read_file(file: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
    records = _parse_records(gzip.GzipFile(fileobj=file, mode="rb"), entry["name"])
    for _, batch in chunk_by_size(
        records,
        lambda record: HEADER_BYTES + len(record["payload"] or b""),
        PIECE_BYTES,
    ):
        yield pa.RecordBatch.from_pylist(list(batch), RECORD_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records committed by ``write_warc`` as ``RECORD_SCHEMA`` rows. Corrupt files raise an error.

    A response's size and digest are computed from the payload that was read. A revisit has a null ``payload`` and
    reports the size and digest of the payload stored for the ``refers_to`` page.
    """
    return read_committed_files(
        spark, folder, _read_file, from_arrow_schema(RECORD_SCHEMA).toDDL()
    )
