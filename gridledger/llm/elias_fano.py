"""Elias-Fano coding of sorted integers with select.

The lowest bits of each value are stored as they are; the rest as gaps in unary, about
two bits a value.  Counts of ones before every block of the unary part lead ``select``
to the right block, so one value is read without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qqi")
#: Bytes of the unary part between two stored counts.
BLOCK = 64


def encode(values: np.ndarray) -> bytes:
    """Non-negative, non-decreasing integers as bytes."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low = max(0, (top // n).bit_length() - 1) if n else 0
    bits = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    unary = np.zeros(n + (top >> low) + 1, np.uint8)
    unary[(values >> np.uint64(low)).astype(np.int64) + np.arange(n)] = 1
    packed = np.packbits(unary, bitorder="little")
    ones = np.add.reduceat(np.unpackbits(packed), np.arange(0, len(packed) * 8, BLOCK * 8), dtype=np.int64)
    counts = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype(np.uint32)
    lows = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
    return _HEAD.pack(n, len(packed), low) + counts.tobytes() + packed.tobytes() + lows.tobytes()


class EliasFano:
    """Values read from ``encode``'s bytes."""

    def __init__(self, data: bytes):
        self._n, size, self._low = _HEAD.unpack_from(data)
        blocks = -(-size // BLOCK)
        at = _HEAD.size
        self._counts = np.frombuffer(data, np.uint32, blocks, at)
        self._unary = np.frombuffer(data, np.uint8, size, at + 4 * blocks)
        self._lows = np.frombuffer(data, np.uint8, -1, at + 4 * blocks + size)

    def __len__(self) -> int:
        return self._n

    def select(self, i: int) -> int:
        """The value at position ``i``."""
        if not 0 <= i < self._n:
            raise IndexError(i)
        block = int(np.searchsorted(self._counts, i, "right")) - 1
        bits = np.unpackbits(self._unary[block * BLOCK : (block + 1) * BLOCK], bitorder="little")
        high = block * BLOCK * 8 + int(np.flatnonzero(bits)[i - int(self._counts[block])]) - i
        first = i * self._low
        lows = np.unpackbits(self._lows[first // 8 : (first + self._low + 7) // 8], bitorder="little")
        return (high << self._low) | sum(int(b) << k for k, b in enumerate(lows[first % 8 : first % 8 + self._low]))

    def all(self) -> np.ndarray:
        """Every value in order."""
        high = np.flatnonzero(np.unpackbits(self._unary, bitorder="little")) - np.arange(self._n)
        bits = np.unpackbits(self._lows, bitorder="little")[: self._n * self._low].reshape(self._n, self._low)
        return (high << self._low) + (bits.astype(np.int64) << np.arange(self._low)).sum(axis=1)
