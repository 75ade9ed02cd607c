import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest

from docloom.llm import queries
from docloom.llm.shards import ShardFile
from docloom.llm.warc import read_warc, write_warc
from tests.llm.corpora import LONG_TEXT, data_dir, generate_text, run_duckdb_query
from tests.support import assert_rows, collect_rows

SCHEMA = "page_id bigint, url string, html string"

# Synthetic test pages.
PAGES = [
    (n, f"https://example.org/{n}", f"<p>{generate_text(n % 150, 200)}</p>")
    for n in range(200)
]


def read_warc_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_query_returns_metadata_for_every_page(spark):
    expected = []
    pages = run_duckdb_query(
        "SELECT page_id, encode(html), max(page_id) OVER (PARTITION BY html) FROM pages",
        data_dir(),
    )
    for page_id, payload, latest_id in pages:
        type_and_ref = (
            ("response", None) if page_id == latest_id else ("revisit", latest_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows(queries.warc_round_trip(spark, data_dir()), expected)


def test_files_are_sorted_size_limited_well_formed_and_independent_of_partitioning(
    spark, tmp_path
):
    for name, rows, n_partitions in (("one", PAGES, 1), ("other run", PAGES[::-1], 5)):
        pages = spark.createDataFrame(rows, SCHEMA).repartition(n_partitions)
        manifest = write_warc(
            pages, str(tmp_path / name), file_bytes=20_000, n_shards=3
        )
    files = read_warc_files(tmp_path / "one")
    assert files == read_warc_files(tmp_path / "other run")
    assert (
        len({name[:12] for name in files}) == 3 < len(files)
        and max(map(len, files.values())) <= 20_000
    )
    stats = (
        (len(data), hashlib.sha256(data).hexdigest(), len(split_gzip_members(data)))
        for data in files.values()
    )
    assert_rows(manifest, [(name, *entry) for name, entry in zip(files, stats)])

    headers = []
    for record in split_gzip_members(b"".join(files.values())):
        header, _, body = record.partition(b"\r\n\r\n")
        headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and body[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
        )
    assert [int(header["Page-ID"]) for header in headers] == list(range(200))
    assert [header["WARC-Refers-To"] for header in headers[:50]] == [
        header["WARC-Record-ID"] for header in headers[150:]
    ]


def test_edge_case_pages_round_trip(spark, as_if_huge, tmp_path):
    # Synthetic URL and payload that simulate WARC header injection.
    url = "http://é.example/a b\r\nWARC-Type: x"
    html = "\r\n\r\nWARC/1.1\r\n🙂\x00"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, url, html),
        (4, "u", "twice"),
        (4, "u", "twice"),
        (None, "u", "twice"),
    ]
    rows += [(None, "u", LONG_TEXT), (5, "u", "x"), (6, "u", "x")]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS payload", "3 AS original"
    )
    write_warc(pages, str(tmp_path / "all"))
    records = read_warc(spark, str(tmp_path / "all"))
    expected = [
        (1, None, "revisit", 2, 0, None),
        (2, None, "response", None, 0, b""),
        (
            3,
            "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x",
            "response",
            None,
            19,
            html.encode(),
        ),
        (4, "u", "response", None, 5, b"twice"),
        (4, "u", "revisit", 4, 5, None),
        (None, "u", "revisit", 4, 5, None),
        (None, "u", "response", None, len(LONG_TEXT.encode()), LONG_TEXT.encode()),
        (5, "u", "revisit", 6, 1, None),
        (6, "u", "response", None, 1, b"x"),
    ]
    assert_rows(records.drop("record_id", "payload_digest", "file"), expected)
    assert len({row["record_id"] for row in collect_rows(records)}) == len(rows)

    write_warc(pages, str(tmp_path / "large"), least_revisit_bytes=5)
    assert_rows(
        read_warc(spark, str(tmp_path / "large"))
        .filter("payload IS NULL")
        .select("page_id"),
        [(4,), (None,)],
    )


def test_reads_only_committed_and_uncorrupted_files(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:3], SCHEMA)
    # Simulate an orphan file left by a failed task.
    (tmp_path / "shard-000009-000000.warc.gz").write_bytes(b"stray")
    write_warc(pages, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 3
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))
    (tmp_path / "shard-000000-000000.warc.gz").write_bytes(gzip.compress(b""))
    with pytest.raises(Exception, match="does not match its manifest"):
        read_warc(spark, str(tmp_path)).count()


def test_shard_file_write_is_atomic(tmp_path):
    with pytest.raises(KeyError), ShardFile(
        tmp_path.as_uri(), 0, 0, ".warc.gz"
    ) as file:
        file.write(b"half")
        assert not (tmp_path / file.name).exists()
        raise KeyError
    assert not list(tmp_path.iterdir())


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(spark.createDataFrame([], SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
