import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from docloom.llm import queries, tokenizer
from docloom.llm.batches import lengths_to_offsets, pack_binary
from docloom.llm.huffman import HuffmanCode, compute_code_lengths
from docloom.llm.token_files import TokenFile, read_token_files, write_token_files
from docloom.llm.tokenizer import DocumentEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    data_dir,
    documents,
    encode_reference_ids,
    generate_text,
    run_duckdb_query,
    tokenizer_path,
)
from tests.support import assert_rows, collect_rows

FRAGMENTS = [
    *"    \n\t\r\x0b\x1c\x85\xa0 　́'~.1éΣİя中🙂\x00ßͺ",
    "'s",
    "the",
    "Wordy" * 2,
    "!#",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_IDS", 3000)
    monkeypatch.setattr(tokenizer, "RUN_BYTES", 500)
    monkeypatch.setattr(tokenizer, "SLOT_BITS", 8)
    rng = random.Random(1)
    encoder = DocumentEncoder(Tokenizer.from_file(tokenizer_path(name)), 7)
    texts = [
        "",
        "",
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)),
    ]
    texts += [
        " ".join(f"{letter} x{letter}{letter}." for letter in tokenizer.LETTERS),
        "\x00" * 24,
    ]
    batches = [
        pa.array(texts)[start:end] for start, end in ((0, 2), (2, 1000), (1000, None))
    ]
    assert [
        ids
        for batch in batches
        for ids in pack_binary(*encoder.encode(batch)).to_pylist()
    ] == encode_reference_ids(name, texts, 7)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k"))
    prefix_tokenizer.normalizer = normalizers.Prepend(">")
    ids, _ = DocumentEncoder(prefix_tokenizer, 7).encode(pa.array(["two words"]))
    assert ids.tolist() == [*prefix_tokenizer.encode("two words").ids, 7]


@pytest.mark.parametrize("max_bits", [3, 4, 6])
@pytest.mark.parametrize(
    "counts",
    [[1, 1, 2, 4, 8, 16], [5, 5, 5, 5, 5], [900, 1, 40, 41, 3, 2], [1, 9], [7]],
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    codes = (
        code
        for code in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in code) <= 1
    )
    unused_length, *lengths = compute_code_lengths(
        np.array([0, *counts]), max_bits
    ).tolist()
    assert (
        unused_length == 0
        and max(lengths) <= max_bits
        and sum(0.5**n for n in lengths) <= 1
    )
    assert np.dot(lengths, counts) == (np.array(list(codes)) @ counts).min()


def test_code_words_are_canonical():
    data, _ = HuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.arange(4), np.array([0, 4])
    )
    assert "".join(map(str, np.unpackbits(data))) == "".join(
        ["10", "0", "110", "111", "0000000"]
    )
    with pytest.raises(ValueError, match="cannot code"):
        compute_code_lengths(np.ones(9), 3)


def test_decodes_any_symbol_range_from_its_bit_offset():
    rng = np.random.default_rng(1)
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 22))
    symbols = rng.integers(40, size=1000)
    data, bit_offsets = code.encode(symbols, lengths_to_offsets([1, 499, 500]))
    starts = np.array([500, 0, 77, 999])
    sizes = np.array([500, 1, 300, 1])
    expected = np.concatenate(
        [symbols[start : start + size] for start, size in zip(starts, sizes)]
    )
    assert np.array_equal(
        code.decode(data.tobytes(), bit_offsets[starts], sizes), expected
    )


def test_query_matches_reference_tokenizer(spark):
    doc_ids, texts = zip(
        *run_duckdb_query(
            "SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir()
        )
    )
    encoded_docs = encode_reference_ids("word_bpe_49k", texts, 2)
    token_counts = [len(encoded) // 4 for encoded in encoded_docs]
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded_docs),
    )
    assert_rows(queries.token_file_round_trip(spark, data_dir()), expected)


def test_edge_case_rows_round_trip_in_order_across_small_files(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        *((n, generate_text(n, 3 * n)) for n in range(100)),
        (100, "a " * 255),
        (101, "a " * 256),
    ]
    path = tokenizer_path("word_bpe_49k")
    manifest = collect_rows(
        write_token_files(
            documents(spark, rows), str(tmp_path), path, 70_000, 9, 3000, n_shards=20
        )
    )
    actual = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )

    expected = encode_reference_ids("word_bpe_49k", [text for _, text in rows], 70_000)
    assert_rows(
        [(row["doc_id"], row["ids"]) for row in actual],
        zip((doc_id for doc_id, _ in rows), expected),
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row["start"] for row in actual] == lengths_to_offsets(
        [len(row["ids"]) // 4 for row in actual]
    )[:-1].tolist()
    assert len(manifest) > 5 and sum(file["n_documents"] for file in manifest) == len(
        rows
    )
    with pa.OSFile(str(tmp_path / min(file["name"] for file in manifest))) as file:
        assert TokenFile(file).ids(4, 5).tobytes() == actual[4]["ids"]


def test_handles_empty_input(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path("word_bpe_49k"), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
