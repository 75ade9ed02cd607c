"""Length-limited canonical Huffman coding, with a vectorized encoder and table-driven decoder."""

import numpy as np

from docloom.llm.batches import lengths_to_offsets, find_run_starts, sum_segments

# The decoder reads 32 bits from the byte where a codeword starts. Up to 7 may precede the codeword, leaving 25.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths limited to ``max_bits``, with 0 for symbols that never occur.

    Uses package-merge (Larmore and Hirschberg, 1990). Ties are broken by symbol, so the result is deterministic.
    """
    used_symbols = np.flatnonzero(counts)
    if max_bits > MAX_CODE_LENGTH or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_symbols)} symbols in at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[used_symbols].astype(np.int64)
    items, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        leaf_masks.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code. Codewords are ordered by length, then symbol, so the lengths fully define the code."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.int64)
        self._table_bits = max(int(lengths.max(initial=0)), 1)
        used_symbols = np.flatnonzero(lengths)
        used_symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        # Each codeword covers all lookup table entries it is a prefix of. Codewords are stored left-aligned in 64 bits.
        n_entries = 1 << (self._table_bits - self._lengths[used_symbols])
        self._words = np.zeros(len(lengths), np.uint64)
        self._words[used_symbols] = lengths_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._table_bits)
        self._table = np.zeros(1 << self._table_bits, np.uint32)
        self._table[: n_entries.sum()] = np.repeat(
            used_symbols << 5 | self._lengths[used_symbols], n_entries
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty symbol lists, each byte-aligned. Return the bytes and the bit offset of every symbol."""
        bit_lengths = self._lengths[symbols]
        if not bit_lengths.all():
            raise ValueError("a symbol has no code word")
        bit_lengths[offsets[1:] - 1] += -sum_segments(bit_lengths, offsets) % 8
        bit_offsets = lengths_to_offsets(bit_lengths)
        stream_indices = bit_offsets[:-1] >> 5
        shifts = (bit_offsets[:-1] & 31).view(np.uint64)
        run_starts = find_run_starts(stream_indices)
        packed = np.bitwise_or.reduceat(self._words[symbols] >> shifts, run_starts)
        stream = np.zeros(bit_offsets[-1] // 32 + 2, np.uint32)
        stream[stream_indices[run_starts]] = packed >> np.uint64(32)
        stream[stream_indices[run_starts] + 1] |= packed.astype(np.uint32)
        return stream.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8], bit_offsets

    def decode(
        self, data: bytes, bit_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks starting at ``bit_offsets``. Vectorized across blocks, with one table lookup per step."""
        n_steps = int(block_sizes.max(initial=0))
        padded = data + bytes(4 * n_steps + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        entries = np.empty((n_steps, len(block_sizes)), np.uint32)
        positions = bit_offsets.astype(np.int64)
        for step in range(n_steps):
            lookahead = windows[positions >> 3] << (positions & 7).astype(np.uint32)
            entries[step] = self._table.take(
                lookahead >> np.uint32(32 - self._table_bits)
            )
            positions += entries[step] & 31
        return entries.T[np.arange(n_steps) < block_sizes[:, None]] >> 5
