"""Token encoding with the ``tokenizers`` library, cached so each task tokenizes a distinct word roughly once."""

import os
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from docloom.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    expand_ranges,
    split_ranges_by_size,
    unpack_binary,
)
from docloom.llm.words import KEY_BYTES, hash_keys, build_word_keys

# The dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")

# Per-task word cache: a hash table of 2 ** SLOT_BITS 32-byte rows, reset once it holds REMEMBERED_IDS token ids.
SLOT_BITS = 20
REMEMBERED_IDS = 1 << 22

# Texts are encoded in chunks of this size so that the working arrays fit in the CPU cache.
RUN_BYTES = 256 * 1024

# UTF-8 lead bytes that never start a whitespace character. The four excluded bytes can start Unicode spaces.
IS_NON_SPACE_LEAD_BYTE = np.isin(
    np.arange(256),
    [*range(0x21, 0x7F), *set(range(0xC2, 0xF5)) - {0xC2, 0xE1, 0xE2, 0xE3}],
)

# Punctuation that always starts a new token when it follows a letter.
PUNCTUATION_BYTES = b'.,;:!?)"#$%&*'
IS_SIGN, IS_LETTER = (
    np.isin(np.arange(256), list(chars))
    for chars in (PUNCTUATION_BYTES, string.ascii_letters.encode())
)

# Latin, Greek and Cyrillic letters. Unicode normalization never composes these with each other.
LETTERS = [char for char in map(chr, range(0x530)) if char.isalpha()]

_PROBE_TEXT = (
    "It's  a test:\n\n of the 12 345 (cuts),   déjà vu !\tIn the end, ΟΔΟΣ camelCase. "
)


def _build_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class _SerializedTokenizer:
    """A JSON tokenizer definition that unpickles as a ``Tokenizer``, which uses far more memory than the JSON."""

    definition: bytes

    def __reduce__(self) -> tuple:
        return _build_tokenizer, (self.definition,)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON so executors need no access to the file. The tokenizer is built lazily."""
    return spark.sparkContext.broadcast(_SerializedTokenizer(Path(path).read_bytes()))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find boundaries between texts, before a space followed by non-whitespace, and at punctuation after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:-1] <= max(PUNCTUATION_BYTES))
    before, current, after = (data[shift:].take(candidates) for shift in range(3))
    is_boundary[1:][candidates] = (
        (current == ord(" ")) & IS_NON_SPACE_LEAD_BYTE.take(after)
    ) | (IS_SIGN.take(current) & IS_LETTER.take(before))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class DocumentEncoder:
    """Encodes each text to the same ids as the tokenizer, without special tokens, and appends ``end_id``.

    Byte-level and end-of-word tokenizers never merge across word boundaries, so token ids can be cached per word
    and concatenated. Falls back to encoding whole texts if the two approaches disagree on a probe text.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._end_id = tokenizer, end_id
        letters = [char for char in LETTERS if len(self._prepared(f"a{char}a")) == 1]
        self._plain_word = f"^ ?(?:{'|'.join(letters)})+$"
        self._spelling = {
            ord(char): "".join(self._prepared(char)) for char in [" ", *letters]
        }
        self._forget()
        probe = _PROBE_TEXT + " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._splits_words = [
            self._by_words(pa.array([probe]))[0].tolist()
        ] == self._in_full([probe])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and each text's offset into them."""
        chunks = (
            texts[start:end]
            for start, end in split_ranges_by_size(
                pc.binary_length(texts).to_numpy(), RUN_BYTES
            )
        )
        ids, lengths = map(
            np.concatenate,
            zip(*map(self._by_words if self._splits_words else self._by_texts, chunks)),
        )
        return np.insert(ids, np.cumsum(lengths), self._end_id), lengths_to_offsets(
            lengths + 1
        )

    def _forget(self) -> None:
        """Reset the cache. Each slot stores the last word hashed to it and the span of that word's ids in the pool."""
        self._table = np.zeros((1 << SLOT_BITS, KEY_BYTES // 8 + 1), np.uint64)
        self._pool, self._n_pooled = np.empty(REMEMBERED_IDS, ID_TYPE), 1

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the inputs of the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _in_full(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._in_full(texts.to_pylist())
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _by_model(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode letter-only words with the model directly. Per-letter preprocessing saves over half the library's time."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in (
            "\n".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spelling)
            .splitlines()
        ):
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.diff(offsets)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Append the token ids of distinct words to the pool and return each word's span as ``start << 32 | length``."""
        is_alphabetic = pc.match_substring_regex(words, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        spans = np.empty(len(words), np.int64)
        for mask, encode in (
            (is_alphabetic, self._by_model),
            (~is_alphabetic, self._by_texts),
        ):
            ids, lengths = encode(words.filter(mask))
            start, self._n_pooled = self._n_pooled, self._n_pooled + len(ids)
            if self._n_pooled > len(self._pool):
                self._pool = np.resize(self._pool, self._n_pooled)
            self._pool[start : self._n_pooled] = ids
            spans[mask] = (start + lengths_to_offsets(lengths)[:-1]) << 32 | lengths
        return spans

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._n_pooled >= REMEMBERED_IDS:
            self._forget()
        data, offsets = unpack_binary(texts)
        boundaries = _find_word_boundaries(data, offsets)
        keys = build_word_keys(data, boundaries[:-1], boundaries[1:])
        slots = hash_keys(keys, SLOT_BITS)
        *cached_keys, spans = self._table.take(slots, axis=0).T
        hit_conditions = [
            np.diff(boundaries) < KEY_BYTES,
            spans > 0,
            *(key == cached for key, cached in zip(keys.T, cached_keys)),
        ]
        misses = np.flatnonzero(~np.logical_and.reduce(hit_conditions))
        spans = spans.astype(np.int64)
        words = pack_binary(data, boundaries).take(misses).dictionary_encode()
        spans[misses] = self._learn(words.dictionary.cast(pa.string()))[words.indices]
        self._table[slots[misses]] = np.column_stack(
            [keys[misses], spans[misses].view(np.uint64)]
        )
        lengths = spans & 0xFFFFFFFF
        ids = self._pool.take(expand_ranges(spans >> 32, lengths))
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        )
