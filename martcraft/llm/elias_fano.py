"""Elias-Fano code: a non-decreasing list of numbers in near-minimal space, with direct access."""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 512
_HEAD = struct.Struct("<qQBQ")


def encode(values: np.ndarray) -> bytes:
    """Code for ``values`` (64-bit, non-decreasing).

    About two bits and the low bits of each number: low bits are stored as they
    are, high ones as a bit vector in which entry ``i`` sets bit ``high + i``.
    The place of every ``SAMPLE``-th set bit follows, for :meth:`EliasFano.select`.
    """
    n = len(values)
    base = int(values[0]) if n else 0
    rest = (np.asarray(values, np.int64) - base).astype(np.uint64)
    span = int(rest[-1]) if n else 0
    low = max(0, (span // n).bit_length() - 1) if n else 0
    places = (rest >> np.uint64(low)).astype(np.int64) + np.arange(n)
    upper = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    upper[places] = 1
    bits = (rest[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    parts = [np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
             np.packbits(upper, bitorder="little").tobytes(), places[::SAMPLE].astype("<u4").tobytes()]
    return _HEAD.pack(base, n, low, len(parts[1])) + b"".join(parts)


class EliasFano:
    """Reads a code made by :func:`encode` at ``start`` of ``data``; ``end`` is where it stops."""

    def __init__(self, data: bytes, start: int = 0):
        self.base, self.n, self.low, upper = _HEAD.unpack_from(data, start)
        at = start + _HEAD.size
        self.lower = np.frombuffer(data, np.uint8, -(-self.n * self.low // 8), at)
        at += len(self.lower)
        self.upper = np.frombuffer(data, np.uint8, upper, at)
        at += upper
        self.samples = np.frombuffer(data, "<u4", -(-self.n // SAMPLE), at)
        self.end = at + 4 * len(self.samples)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """Place of set bit ``i``: from the sample before it on, a few bytes are counted."""
        at = int(self.samples[i // SAMPLE])
        left = i % SAMPLE
        byte = at // 8
        skip = at % 8
        while True:
            places = np.flatnonzero(np.unpackbits(self.upper[byte:byte + 256], bitorder="little")[skip:])
            if left < len(places):
                return byte * 8 + skip + int(places[left])
            left -= len(places)
            byte, skip = byte + 256, 0

    def __getitem__(self, i: int) -> int:
        """Number ``i``, without decoding the others."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        first = i * self.low
        piece = int.from_bytes(self.lower[first // 8:(first + self.low + 7) // 8].tobytes(), "little")
        return self.base + ((self.select(i) - i) << self.low) + (piece >> first % 8 & (1 << self.low) - 1)

    def decode(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(self.upper, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.lower, bitorder="little", count=self.n * self.low).reshape(self.n, self.low)
        low = (bits.astype(np.int64) << np.arange(self.low, dtype=np.int64)).sum(axis=1) if self.low else 0
        return self.base + (high.astype(np.int64) << self.low) + low
