"""Predefined queries that run each operator with its production settings on a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from docloom.llm.corpus import text_or_empty
from docloom.llm.exact_dedup import to_normalized_bytes, find_exact_duplicates
from docloom.llm.jaccard import find_similar_texts
from docloom.llm.lm_scoring import score_documents
from docloom.llm.mixing import compute_mixing_rates
from docloom.llm.nn_descent import find_similar_vectors
from docloom.llm.packing import pack_documents
from docloom.llm.personal_data import KINDS, find_personal_data
from docloom.llm.quality import score_quality
from docloom.llm.token_files import read_token_files, write_token_files
from docloom.llm.warc import read_warc, write_warc
from docloom.operators.joins import lookup_join
from docloom.scratch import scratch_folder
from docloom.sources.tables import table_path

# Target fraction of tokens per domain: good text in four languages, and no low-quality text.
JUNK_DOMAIN = "low_quality"
DOMAIN_TARGETS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12, JUNK_DOMAIN: 0.0}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def get_domain_examples(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> DataFrame:
    """Return ``(text, domain)`` for labelled ``docs``: the language, or ``JUNK_DOMAIN`` if any quality label is 0."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    domain = when(col("quality") > 0, col("lang")).when(
        col("quality") == 0, JUNK_DOMAIN
    )
    return lookup_join(docs.select("doc_id", "text", "lang"), labels, "doc_id").select(
        "text", domain.alias("domain")
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that meet ``DOMAIN_TARGETS`` while preserving the corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_mixing_rates(
        docs, get_domain_examples(spark, data_dir, docs), DOMAIN_TARGETS
    ).drop("key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and mark the one to keep in each group.

    ``text_sha256`` identifies the text for external systems. It is not used for deduplication.
    """
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", sha2(to_normalized_bytes(text_or_empty()), 256)
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the weakly supervised quality classifier and flag whether to keep it."""
    return score_quality(_read_texts(spark, data_dir)).select(
        "doc_id", "quality_score", "kept"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings: those with the same label and a cosine similarity of at least 0.93."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent and a unigram model, with 1/7 held out of training."""
    return score_documents(
        _read_texts(spark, data_dir),
        held_out=crc32(col("doc_id").cast("string")) % 7 == 2,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the unobfuscated spans, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(unobfuscated_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    unobfuscated_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    folder = folder or scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, read them back and return their offsets, lengths and checksums."""
    folder = folder or scratch_folder(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        folder,
        _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        docs,
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=1,
        window=2048,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, placing lexically similar documents together."""
    return packing_plan(_read_texts(spark, data_dir), tokenizer_dir)


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: those whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return find_similar_texts(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )
