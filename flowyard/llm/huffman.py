"""Canonical Huffman codes of limited length for arrays of token ids.

Bits are written in order, most significant first. A checkpoint every
``STRIDE`` ids records the bit at which the next code begins, so the decoder
reads all stretches of a block side by side: one table lookup gives the next id
of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longest code. A table of 2 ** 16 entries then decodes any id, and three bytes hold a code at any bit.
LIMIT = 16
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code lengths up to ``limit`` bits for symbols with these counts, all above zero (package-merge)."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    lengths = np.full(n, int(n == 1), np.int64)
    if n < 2:
        return lengths
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    packages, single = np.empty(0, np.int64), []
    for _ in range(limit):
        merged = np.concatenate((leaves, packages))
        rank = np.argsort(merged, kind="stable")
        single.append(rank < n)
        merged = merged[rank][: len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    wanted = 2 * n - 2
    for is_leaf in reversed(single):
        alone = int(is_leaf[:wanted].sum())
        lengths[order[:alone]] += 1
        wanted = 2 * (wanted - alone)
    return lengths


@dataclass
class CodeBook:
    """Codes for the ids that occur: shorter ones first, and by id among equal lengths."""
    ids: np.ndarray
    lengths: np.ndarray

    def __post_init__(self) -> None:
        order = np.lexsort((self.ids, self.lengths))
        ids, lengths = np.asarray(self.ids, np.int64)[order], np.asarray(self.lengths, np.int64)[order]
        span = 1 << (LIMIT - lengths)
        first = np.cumsum(span) - span
        top = int(ids.max(initial=0)) + 1
        self.code, self.size = np.zeros(top, np.uint32), np.zeros(top, np.uint8)
        self.code[ids], self.size[ids] = first, lengths  # left-aligned to LIMIT bits
        self.next_id, self.next_size = np.zeros(1 << LIMIT, np.uint32), np.ones(1 << LIMIT, np.uint8)
        self.next_id[: span.sum()], self.next_size[: span.sum()] = np.repeat(ids, span), np.repeat(lengths, span)

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Encode the blocks ``ids[ends[i]:ends[i + 1]]``, each from a whole byte on.

        Returns the bytes, where each block begins and the last ends in them,
        and per block the bit offset of every ``STRIDE``-th code.
        """
        bits = np.concatenate(([0], np.cumsum(self.size[ids], dtype=np.int64)))
        used = bits[ends]
        edges = np.concatenate(([0], np.cumsum(np.diff(used) + 7 >> 3)))
        starts = bits[:-1] + np.repeat(edges[:-1] * 8 - used[:-1], np.diff(ends))
        out = np.zeros(int(edges[-1]) + 2, np.uint8)
        if len(ids):
            window = (self.code[ids] << np.uint32(8)) >> (starts & 7).astype(np.uint32)
            byte = starts >> 3
            first = np.flatnonzero(np.diff(byte, prepend=-1))
            # Codes never overlap, so the sum of the windows that begin in a byte is their union.
            joined, byte = np.add.reduceat(window, first), byte[first]
            for k, shift in enumerate((16, 8, 0)):
                out[byte + k] |= (joined >> np.uint32(shift)).astype(np.uint8)
        return out, edges, [(starts[i:j:STRIDE] - 8 * e).astype("<u4")
                            for i, j, e in zip(ends[:-1].tolist(), ends[1:].tolist(), edges[:-1].tolist(), strict=True)]

    def decode(self, payload: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ``STRIDE`` ids that follow each bit offset in ``at``, as a row of 32-bit numbers.

        A row runs on past the end of its block; the caller knows how many ids count.
        """
        raw = np.concatenate((payload, np.zeros(2, np.uint8))).astype(np.uint32)
        window = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
        at, last = at.astype(np.int64), len(window) - 1
        out = np.empty((STRIDE, len(at)), "<u4")
        for k in range(STRIDE):
            code = (window[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32)) & np.uint32((1 << LIMIT) - 1)
            out[k] = self.next_id[code]
            at += self.next_size[code]
        return np.ascontiguousarray(out.T)
