"""A wavelet matrix: a sequence of token ids as bit-planes that answer queries in place.

Plane by plane, from the highest bit, ids with a 0 move before ids with a 1, keeping their
order. Ranks sampled every 512 bits then give any token, the count of a token before a
position, and the place of its n-th occurrence, without unpacking the sequence.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 512  # bits between stored ranks


class WaveletMatrix:
    """``planes`` holds each plane's bits, ``ranks`` the ones before every sample, ``zeros`` the
    zeros of each plane."""

    def __init__(self, size: int, planes: np.ndarray, ranks: np.ndarray, zeros: np.ndarray):
        self.size, self.planes, self.ranks, self.zeros = size, planes, ranks, zeros
        self.width = len(zeros)

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> "WaveletMatrix":
        """``width``: bits of the largest id."""
        length = -(-max(1, len(ids)) // SAMPLE) * SAMPLE // 8
        planes, zeros = np.zeros((width, length), np.uint8), np.zeros(width, np.int64)
        for level in range(width):
            ones = (ids >> ids.dtype.type(width - 1 - level)) & ids.dtype.type(1) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, :len(packed)] = packed
            low = ids[np.flatnonzero(~ones)]
            zeros[level] = len(low)
            ids = np.concatenate([low, ids[np.flatnonzero(ones)]])
        return cls(int(len(ids)), planes, cls.sampled(planes), zeros)

    @staticmethod
    def sampled(planes: np.ndarray) -> np.ndarray:
        words = np.bitwise_count(planes.view("<u8")).reshape(len(planes), -1, SAMPLE // 64).sum(2)
        return (np.cumsum(words, axis=1) - words).astype("<u4")

    def ones_before(self, level: int, at: int) -> int:
        sample, rest = divmod(at, SAMPLE)
        if sample == self.ranks.shape[1]:
            return self.size - int(self.zeros[level])
        start = sample * SAMPLE // 8
        bits = self.planes[level, start:start + rest // 8 + 1]
        return (int(self.ranks[level, sample]) + int(np.bitwise_count(bits[:rest // 8]).sum())
                + (int(bits[-1]) & ((1 << rest % 8) - 1)).bit_count())

    def __getitem__(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for level in range(self.width):
            ones = self.ones_before(level, at)
            bit = self.ones_before(level, at + 1) - ones
            at = int(self.zeros[level]) + ones if bit else at - ones
            token = token * 2 + bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        start = 0
        for level in range(self.width):
            low, high = self.ones_before(level, start), self.ones_before(level, end)
            if token >> (self.width - 1 - level) & 1:
                start, end = int(self.zeros[level]) + low, int(self.zeros[level]) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end`` (default: anywhere)."""
        if token >> self.width:
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, nth: int) -> int:
        """Position of the token's ``nth`` occurrence, counted from 0; -1 if there are fewer."""
        if nth < 0 or nth >= self.count(token):
            return -1
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            if self.count(token, middle + 1) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if self.width <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level in range(self.width - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            above, zeros = np.empty_like(ids), int(self.zeros[level])
            above[np.flatnonzero(~ones)] = ids[:zeros]
            above[np.flatnonzero(ones)] = ids[zeros:] | kind(1 << (self.width - 1 - level))
            ids = above
        return ids
