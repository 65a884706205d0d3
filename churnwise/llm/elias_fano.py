"""Elias-Fano encoding of non-decreasing integers."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QqB")
_BLOCK = 64  # bytes of the high part for each entry of the select directory


class EliasFano:
    """n non-decreasing integers up to u in about 2 + log2(u/n) bits each.

    The low bits of each value are stored as they are. The high parts are a bit vector in which
    the i-th one stands at high(i) + i, so ``select`` finds a value from the position of a one:
    a directory of 32-bit counts leads to a block of 64 bytes, which is searched directly.
    """

    def __init__(self, count: int, base: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.base, self.low_bits, self.low, self.high = count, base, low_bits, low, high
        ones = np.bitwise_count(np.pad(high, (0, -len(high) % _BLOCK))).reshape(-1, _BLOCK)
        self._before = np.concatenate([[0], np.cumsum(ones.sum(axis=1, dtype=np.uint32), dtype=np.uint32)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, base = len(values), int(values[0]) if len(values) else 0
        rest = (values - base).astype(np.uint64)
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((rest[:, None] >> shifts) & np.uint64(1)).astype(np.uint8))
        at = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        bits[at] = 1
        return cls(n, base, low_bits, low, np.packbits(bits))

    def select(self, start: int, stop: int) -> np.ndarray:
        """The values number ``start`` to ``stop`` - 1; only their part of the bits is unpacked."""
        if start >= stop:
            return np.zeros(0, np.int64)
        first = int(np.searchsorted(self._before, start, "right")) - 1
        last = int(np.searchsorted(self._before, stop, "left"))
        ones = np.flatnonzero(np.unpackbits(self.high[first * _BLOCK: last * _BLOCK]))
        skip = start - int(self._before[first])
        high = ones[skip: skip + stop - start] + first * _BLOCK * 8 - np.arange(start, stop)
        bit, width = start * self.low_bits, (stop - start) * self.low_bits
        bits = np.unpackbits(self.low[bit // 8: (bit + width + 7) // 8])[bit % 8: bit % 8 + width]
        low = bits.reshape(stop - start, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (high << self.low_bits) + low + self.base

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, self.base, self.low_bits) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, base, low_bits = _HEAD.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        cut = (count * low_bits + 7) // 8
        return cls(count, base, low_bits, body[:cut], body[cut:])
