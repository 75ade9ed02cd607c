"""Read and write a corpus as binary files of Huffman-coded token ids, sorted by ``doc_id``.

All files share one Huffman code, built from corpus-wide token counts. File layout (numbers are little-endian):

    codes         each document's encoded token ids, starting on a byte boundary, most significant bit first
    code lengths  one byte per token id, used to reconstruct the canonical Huffman code
    documents     one ``DOCUMENT_DTYPE`` record per document
    checkpoints   the bit offset (uint64) of each block, an independently decodable run of a document's tokens
    trailer       ``TRAILER_FORMAT``: the sizes of the four sections above, the tokens per block, and ``MAGIC``
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docloom.llm.batches import (
    compute_histogram,
    lengths_to_offsets,
    pack_binary,
    pieces,
    expand_ranges,
    split_ranges_by_size,
    unpack_binary,
)
from docloom.llm.corpus import text_or_empty
from docloom.llm.huffman import HuffmanCode, compute_code_lengths
from docloom.llm.shards import (
    FILE_ENTRY_SCHEMA,
    KeyRanges,
    ShardFile,
    prepare_output_folder,
    commit,
    read_committed_files,
    chunk_by_size,
)
from docloom.llm.tokenizer import ID_TYPE, DocumentEncoder, broadcast_tokenizer
from docloom.operators.ordered import OrderedRows, sum_before
from docloom.operators.sizing import repartition_small_input
from docloom.scratch import materialize, scratch_scope

MAGIC = b"TOKHUFF1"
TRAILER_FORMAT = "<5Q8s"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
CHECKPOINT_DTYPE = np.dtype("<i8")

# Smaller blocks need more checkpoints, but allow more blocks to be decoded in parallel.
BLOCK_TOKENS = 256

FILE_BYTES = 256 * 1024 * 1024

# Number of tokens decoded per batch, including block padding.
DECODE_BATCH_TOKENS = 1 << 20


def _compute_block_layout(
    n_tokens: np.ndarray, block_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each block and the block offset of each document."""
    n_blocks = -(-n_tokens // block_tokens)
    block_starts = expand_ranges(np.zeros_like(n_blocks), n_blocks) * block_tokens
    return np.minimum(
        np.repeat(n_tokens, n_blocks) - block_starts, block_tokens
    ), lengths_to_offsets(n_blocks)


class TokenFile:
    """A random-access token file reader that decodes only the requested range of documents."""

    def __init__(self, file: pa.NativeFile):
        file.seek(file.size() - struct.calcsize(TRAILER_FORMAT))
        code_bytes, *index_bytes, block_tokens, magic = struct.unpack(
            TRAILER_FORMAT, file.read()
        )
        if magic != MAGIC:
            raise ValueError("not a token file")
        file.seek(code_bytes)
        index = map(file.read, index_bytes)
        code_lengths, self.documents, checkpoints = map(
            np.frombuffer, index, (np.uint8, DOCUMENT_DTYPE, CHECKPOINT_DTYPE)
        )
        self.n_tokens = self.documents["n_tokens"].astype(np.int64)
        self._file = file
        self._code = HuffmanCode(code_lengths)
        self._checkpoints = np.append(checkpoints, 8 * code_bytes)
        self._block_sizes, self._first_blocks = _compute_block_layout(
            self.n_tokens, block_tokens
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids of the documents at positions ``[start, end)`` in this file."""
        start_block, end_block = self._first_blocks[[start, end]]
        bit_offsets = self._checkpoints[start_block : end_block + 1]
        data = self._file.read_at(
            (bit_offsets[-1] - bit_offsets[0]) // 8, bit_offsets[0] // 8
        )
        return self._code.decode(
            data,
            bit_offsets[:-1] - bit_offsets[0],
            self._block_sizes[start_block:end_block],
        ).astype(ID_TYPE, copy=False)


def _encode_documents(
    tokenized_docs: DataFrame, id_type: np.dtype, code_lengths: np.ndarray
) -> DataFrame:
    """Huffman-encode each document into ``codes`` and ``checkpoints``. Runs before the sort to reduce shuffle size."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths)
        for batch in pieces(batches, "ids"):
            symbols, offsets = unpack_binary(batch["ids"], id_type)
            data, bit_offsets = codec.encode(symbols.astype(np.intp), offsets)
            block_sizes, block_offsets = _compute_block_layout(
                np.diff(offsets), BLOCK_TOKENS
            )
            doc_start_bits = np.repeat(
                bit_offsets[offsets[:-1]], np.diff(block_offsets)
            )
            checkpoints = pack_binary(
                (
                    bit_offsets[lengths_to_offsets(block_sizes)[:-1]] - doc_start_bits
                ).astype(CHECKPOINT_DTYPE),
                block_offsets,
            )
            encoded = batch.drop_columns("ids").append_column(
                "codes", pack_binary(data, bit_offsets[offsets] // 8)
            )
            yield encoded.append_column("checkpoints", checkpoints)

    return tokenized_docs.mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, codes binary, checkpoints binary"
    )


def _write_file(
    file: ShardFile, rows: Iterator[dict], code_lengths: np.ndarray
) -> dict[str, int]:
    documents = bytearray()
    checkpoints = bytearray()
    n_tokens = 0
    for row in rows:
        documents += np.array(
            (row["doc_id"] or 0, row["doc_id"] is None, row["n_tokens"]), DOCUMENT_DTYPE
        ).tobytes()
        checkpoints += (
            np.frombuffer(row["checkpoints"], CHECKPOINT_DTYPE) + 8 * file.size
        ).tobytes()
        n_tokens += row["n_tokens"]
        file.write(row["codes"])
    index = (code_lengths.tobytes(), documents, checkpoints)
    file.write(
        b"".join(
            [
                *index,
                struct.pack(
                    TRAILER_FORMAT, file.size, *map(len, index), BLOCK_TOKENS, MAGIC
                ),
            ]
        )
    )
    return {
        "n_documents": len(documents) // DOCUMENT_DTYPE.itemsize,
        "n_tokens": n_tokens,
    }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
    file_bytes: int = FILE_BYTES,
    n_shards: int | None = None,
) -> DataFrame:
    """Write the token ids of each full text, followed by ``end_id``, to ``folder`` and return the manifest.

    The decoding table has at most 2 ** ``max_code_bits`` entries. ``file_bytes`` is the target file size, and
    documents are never split across files. Null and empty texts are stored as just ``end_id``. Rows are not
    deduplicated; null ``doc_id`` values sort first, and ties are broken by the encoded bytes. Other columns are
    ignored. An empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    uri = prepare_output_folder(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    vocab_size = max(end_id, *tokenizer.value.get_vocab().values()) + 1
    id_type = np.min_scalar_type(vocab_size)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(tokenizer.value, end_id)
        for batch in pieces(batches, "text"):
            token_ids, offsets = encoder.encode(batch["text"])
            packed_ids = pack_binary(token_ids.astype(id_type), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": packed_ids,
                }
            )

    def get_row_size(row: dict) -> int:
        return len(row["codes"]) + len(row["checkpoints"]) + DOCUMENT_DTYPE.itemsize

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        rows = (
            row
            for batch in pieces(chain([first_batch], batches), "codes")
            for row in batch.to_pylist()
        )
        for file_index, file_rows in chunk_by_size(rows, get_row_size, file_bytes):
            with ShardFile(
                uri, first_batch["shard"][0].as_py(), file_index, ".tokens"
            ) as file:
                file_stats = _write_file(file, file_rows, code_lengths)
            yield file.entry(**file_stats)

    with scratch_scope(spark):
        texts = repartition_small_input(
            docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        )
        tokenized_docs = materialize(
            texts.mapInArrow(tokenize, "doc_id bigint, n_tokens bigint, ids binary"),
            "ids",
        )
        token_counts = compute_histogram(
            tokenized_docs,
            "ids",
            lambda values: unpack_binary(values, id_type)[0],
            vocab_size,
        )
        code_lengths = compute_code_lengths(token_counts, max_code_bits)
        key_ranges = KeyRanges.of(
            tokenized_docs,
            "doc_id",
            col("n_tokens") + DOCUMENT_DTYPE.itemsize,
            n_shards,
        )
        shards = key_ranges.sort(
            _encode_documents(tokenized_docs, id_type, code_lengths), "codes"
        )
        entries = shards.mapInArrow(
            write_shard, f"{FILE_ENTRY_SCHEMA}, n_documents bigint, n_tokens bigint"
        )
        sorted_entries = OrderedRows.of(materialize(entries, "files"), ["name"])
        return commit(
            sorted_entries.scan(start=sum_before(col("n_tokens"))).rows, folder
        )


def _read_file(file: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
    reader = TokenFile(file)
    token_offsets = entry["start"] + lengths_to_offsets(reader.n_tokens)
    for start, end in split_ranges_by_size(
        reader.n_tokens + BLOCK_TOKENS, DECODE_BATCH_TOKENS
    ):
        documents = reader.documents[start:end]
        n_tokens = reader.n_tokens[start:end]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["no_id"].copy()
                ),
                "start": token_offsets[start:end],
                "n_tokens": n_tokens,
                "ids": pack_binary(
                    reader.ids(start, end), lengths_to_offsets(n_tokens)
                ),
            }
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files committed by ``write_token_files`` as ``(doc_id, start, n_tokens, ids)``. Corrupt files raise.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    return read_committed_files(
        spark,
        folder,
        _read_file,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
