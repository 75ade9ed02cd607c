import pyarrow as pa
import pytest

from docloom.llm.batches import BATCH_BYTES_SETTING, PIECE_BYTES, pieces, small_batches
from docloom.llm.packing import pack_documents
from docloom.llm.quality import drop_low_quality
from docloom.llm.tokenizer import DocumentEncoder
from tests.llm.corpora import documents, generate_text, tokenizer_path


def test_small_batches_limits_batch_size_without_splitting_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    short_length = PIECE_BYTES // 10
    long_length = 3 * PIECE_BYTES
    texts = spark.range(41, numPartitions=1).selectExpr(
        f"repeat('x', if(id < 40, {short_length}, {long_length})) AS text"
    )
    with small_batches(spark):
        batches = [
            row.lengths
            for row in texts.mapInArrow(
                get_text_lengths, "lengths array<bigint>"
            ).collect()
        ]
    assert [length for batch in batches for length in batch] == [short_length] * 40 + [
        long_length
    ]
    assert all(sum(batch[:-1]) <= PIECE_BYTES for batch in batches)


def test_small_batches_restores_batch_size_after_failure(spark):
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    with pytest.raises(RuntimeError), small_batches(spark):
        raise RuntimeError
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_batch_bytes


@pytest.mark.parametrize("operator", ["filter", "pack"])
def test_operators_never_send_oversized_batches_to_python(spark, monkeypatch, operator):
    piece_bytes = 20_000
    n_oversized = spark.sparkContext.accumulator(0)

    def count_if_oversized(texts: pa.Array) -> None:
        n_oversized.add(int(texts.nbytes > 4 * piece_bytes))

    def spy_pieces(batches, column):
        for batch in batches:
            count_if_oversized(batch[column])
            yield from pieces([batch], column)

    class SpyEncoder(DocumentEncoder):
        def encode(self, texts):
            count_if_oversized(texts)
            return super().encode(texts)

    for module in ("batches", "packing"):
        monkeypatch.setattr(
            f"docloom.llm.{module}.PIECE_BYTES", piece_bytes, raising=False
        )
        monkeypatch.setattr(f"docloom.llm.{module}.pieces", spy_pieces)
    monkeypatch.setattr("docloom.llm.packing.DocumentEncoder", SpyEncoder)
    docs = documents(spark, [(n, generate_text(n, 150)) for n in range(800)])
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    if operator == "filter":
        result = drop_low_quality(docs)
    else:
        result = pack_documents(
            docs,
            tokenizer_path("byte_bpe_50k"),
            1,
            window=16_384,
            shard_bytes=3 * piece_bytes,
        )
    assert {row.doc_id for row in result.collect()} == set(range(800))
    assert (
        n_oversized.value == 0
        and spark.conf.get(BATCH_BYTES_SETTING) == original_batch_bytes
    )
