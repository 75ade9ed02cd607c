"""Small test corpora. All texts are synthetic."""

import os
import random
import re
import string

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

Row = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "kept key row node rank columns place _salt shard level n_tokens start domain spans n_shingles draw a.b"
).split()


def generate_text(seed: int, n_words: int, prefix: str = "") -> str:
    """Generate sentences of stop words and synthetic words. The synthetic words start with ``prefix``."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        synthetic_word = prefix + "".join(
            rng.choices(["ka", "lo", "mi", "ren", "tu", "é", "sa", "vor"], k=3)
        )
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.35
            else synthetic_word
        )
        words.append(word + rng.choice([""] * 10 + [",", "."]))
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


LONG_TEXT = generate_text(0, 90_000)

EDGE_CASE_ROWS: list[Row] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (None, "a row without an id"),
    (None, None),
    (-4, "a row without an id"),
    (-5, "this row is there twice"),
    (-5, "this row is there twice"),
    (-6, "one id with one text"),
    (-6, "and that id with another"),
    (-7, "İstanbul ΟΔΟΣ café 🙂   x\x00y \x1c 中文 <|endoftext|> ~ it's  \n\n 12"),
    (-8, "One"),
    (-9, "one"),
    (2**63 - 1, LONG_TEXT),
    (-(2**63), LONG_TEXT + " more"),
]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a documents DataFrame with three partitions and every column in ``CLASHING_COLUMNS``."""
    struct_array = pa.array(
        rows, pa.struct({"doc_id": pa.int64(), "text": pa.string()})
    )
    extra_columns = (f"'mine' AS `{name}`" for name in CLASHING_COLUMNS)
    return (
        spark.createDataFrame(pa.Table.from_struct_array(struct_array))
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def to_document_rows(rows: list[Row]) -> list[tuple]:
    """Extend each row with the extra columns that ``documents`` adds."""
    return [(*row, *["mine"] * len(CLASHING_COLUMNS)) for row in rows]


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def min_component_ids(ids: list[int | None], adjacency: np.ndarray) -> list[int | None]:
    """Return the minimum id in each row's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(ids))
    for a, b in np.argwhere(adjacency):
        if labels[a] != labels[b]:
            labels[labels == labels[a]] = labels[b]
    return [
        min(
            (ids[i] for i in np.flatnonzero(labels == label) if ids[i] is not None),
            default=None,
        )
        for label in labels
    ]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def encode_reference_ids(
    tokenizer_name: str, texts: list[str | None], eos_id: int
) -> list[bytes]:
    """Tokenize each text in full, append ``eos_id``, and serialize the token ids as little-endian uint32."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]


def data_dir(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_duckdb_query(query: str, dataset_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "embeddings", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'"
            )
        return connection.sql(query).fetchall()
