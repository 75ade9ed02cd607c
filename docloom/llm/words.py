"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from docloom.llm.batches import lengths_to_offsets, sum_segments

# 2^64 divided by the golden ratio: an odd multiplier that spreads a hash over all bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A key stores the first KEY_BYTES bytes of a word. Padding mask ``n`` has all bytes from index ``n`` onward set.
KEY_BYTES = 24
KEY_PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[indices[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> "Words":
        """Split non-null texts on ASCII whitespace, lowercasing ASCII letters first by default."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        encoded = word_lists.flatten().dictionary_encode()
        indices = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
        offsets = lengths_to_offsets(
            sum_segments(is_word, word_lists.offsets.to_numpy())
        )
        return cls(encoded.dictionary, indices[is_word].astype(np.intp), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word occurrence."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def terminated(self) -> "Words":
        """Return a copy with an empty-string sentinel, which never occurs as a word, appended to each text."""
        distinct = pa.concat_arrays([self.distinct, pa.array([""], self.distinct.type)])
        indices = np.insert(self.indices, self.offsets[1:], len(self.distinct))
        return Words(distinct, indices, lengths_to_offsets(self.lengths + 1))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` word hashes into one n-gram hash."""
    combined = hashes[: max(len(hashes) - n + 1, 0)].copy()
    for shift in range(1, n):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + len(combined)]
    return combined


def build_word_keys(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack each word's first ``KEY_BYTES`` bytes into a uint64 row, padded with 0xFF, which UTF-8 never uses."""
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data) + 1, f"V{KEY_BYTES}", padded, strides=1)
    keys = windows[starts].view(np.uint64).reshape(-1, KEY_BYTES // 8)
    keys |= KEY_PADDING_MASKS.take(ends - starts, axis=0, mode="clip")
    return keys


def hash_keys(keys: np.ndarray, n_bits: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        hashes ^= hashes >> np.uint64(29)
        hashes += column
        hashes *= HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def hash_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_bits: int
) -> np.ndarray:
    """Hash each word in full. The few words longer than ``KEY_BYTES`` are hashed individually."""
    hashes = hash_keys(build_word_keys(data, starts, ends), n_bits)
    long_indices = np.flatnonzero(ends - starts > KEY_BYTES)
    hashes[long_indices] = [
        xxh3_64_intdigest(data[start:end]) >> (64 - n_bits)
        for start, end in zip(starts[long_indices], ends[long_indices])
    ]
    return hashes
