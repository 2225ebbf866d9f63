"""Canonical length-limited Huffman codes over token ids, coded and decoded in independent blocks.

A block carries a checkpoint, the bit at which every ``STRIDE``-th token
starts.  Decoding therefore runs through all strides of a block side by side,
one table lookup per token.
"""

from __future__ import annotations

import numpy as np

STRIDE = 256


def code_lengths(counts: np.ndarray, most_bits: int) -> np.ndarray:
    """Optimal code lengths of at most ``most_bits`` for symbols of the given positive counts (package-merge)."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.uint8)
    if n > 1 << most_bits:
        raise ValueError(f"{n} symbols need codes of more than {most_bits} bits")
    order = np.argsort(counts, kind="stable")
    symbols = counts[order].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(most_bits):
        merged = np.concatenate([symbols, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)
        merged = merged[rank][:len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for is_symbol in reversed(levels):
        chosen = int(is_symbol[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Codebook:
    """The canonical code of ``ids`` (ascending) with the given lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, most_bits: int):
        order = np.lexsort((ids, lengths))
        self.bits, ids, lengths = most_bits, ids[order], lengths[order].astype(np.int64)
        width = np.left_shift(1, most_bits - lengths)  # the share of all bit strings that a code takes
        first = np.cumsum(width) - width
        top = int(ids.max()) + 1 if len(ids) else 0
        self.codes, self.lengths = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.codes[ids], self.lengths[ids] = first >> (most_bits - lengths), lengths
        spare = (1 << most_bits) - int(width.sum())
        self.symbol_at = np.concatenate([np.repeat(ids, width), np.zeros(spare, np.int64)]).astype("<u4")
        self.length_at = np.concatenate([np.repeat(lengths, width), np.ones(spare, np.int64)]).astype(np.uint8)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of a block and its checkpoints (unsigned 32-bit bit offsets)."""
        if not len(ids):
            return b"", b""
        lengths = self.lengths[ids]
        at = np.cumsum(lengths) - lengths
        word = at >> 5
        wide = self.codes[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        size = int(word[-1]) + 2
        # Codes never share a bit, so sums of the parts below 2**32 are exact in double precision.
        words = np.bincount(word, wide >> np.uint64(32), size) + np.bincount(word + 1, wide & np.uint64(0xFFFFFFFF), size)
        used = (int(at[-1] + lengths[-1]) + 7) // 8
        return words.astype(">u4").tobytes()[:used], at[::STRIDE].astype("<u4").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        if not n:
            return np.empty(0, "<u4")
        data = np.frombuffer(bits + bytes(STRIDE * self.bits // 8 + 8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        out = np.empty((min(STRIDE, n), len(at)), "<u4")
        shift = np.uint32(32 - self.bits)
        for row in out:
            key = (window[at >> 3] << (at & 7).astype(np.uint32)) >> shift
            row[:] = self.symbol_at[key]
            at += self.length_at[key]
        return out.T.reshape(-1)[:n]
