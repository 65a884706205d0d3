"""64-bit hashes of words and of runs of words, as numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a HashFilter: 4 MB, whatever it holds.
FILTER_BITS = 1 << 25

#: Most powers in a table that is kept, a power of two.
KEPT_POWERS = 1 << 20

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_INVERSE = pow(_MULTIPLIERS[0], -1, 1 << 64)
_IN_WORD = np.ones(256, bool)
_NUMBERS = np.arange(1, 257, dtype=np.uint64)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False  # space, tab, line feed, vertical tab, form feed, return


def _new_powers(n: int, base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(n, base, np.uint64))


_kept_powers = lru_cache(maxsize=None)(_new_powers)


def _powers(n: int, base: int = _MULTIPLIERS[0]) -> np.ndarray:
    """The first powers of ``base``, at least n of them; those for texts up to ``KEPT_POWERS`` bytes are computed once."""
    size = 1 << n.bit_length()
    return (_kept_powers if size <= KEPT_POWERS else _new_powers)(size, base)


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of each word of a UTF-8 text; words are cut at ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    # As in string_hashes: a difference of two sums, shifted back to the start of the text.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_NUMBERS.take(data, mode="clip") * _powers(len(data))[: len(data)], out=sums[1:])
    own = (sums[ends] - sums[starts]) * _powers(len(data), _INVERSE)[starts] * np.uint64(_MULTIPLIERS[0])
    return starts, ends, _joined(own, (ends - starts).astype(np.uint64))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    first, second = map(np.uint64, _MULTIPLIERS)
    h = left * first + right
    h ^= h >> np.uint64(32)
    h *= second
    h ^= h >> np.uint64(29)
    return h


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Each hash once, in ascending order; many times faster than ``np.unique`` for numbers of 64 bits."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive items; number i starts at item i.

    Runs of 1, 2, 4, ... items are joined in pairs, the last pair overlapping if need be.
    """
    if len(items) < length:
        return np.zeros(0, np.uint64)
    runs, size = items, 1
    while size < length:
        step = min(size, length - size)
        runs = _joined(runs[:-step], runs[step:])
        size += step
    return runs


_BYTES = _joined(np.arange(256, dtype=np.uint64), np.arange(1, 257, dtype=np.uint64))


def string_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of ``lengths``, the hash of each string of that many bytes; number i starts at byte i.

    Sums of bytes times powers of an odd base, modulo 2**64, are built once. The difference of two
    sums is the hash of the string between them, shifted back by the inverse power of its start.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES.take(data, mode="clip") * _powers(len(data))[: len(data)], out=sums[1:])
    back, found = _powers(len(data), _INVERSE), []
    for length in lengths:
        h = sums[length:] - sums[: max(0, len(sums) - length)]
        h *= back[: len(h)]
        h ^= h >> np.uint64(32)
        h *= np.uint64(_MULTIPLIERS[1])
        h ^= h >> np.uint64(29)
        found.append(h)
    return found


class HashFilter:
    """A set of 64-bit hashes in a fixed number of bits. It may find hashes that aren't in it, never miss one."""

    def __init__(self, hashes: DataFrame | None = None):
        self.bits = np.zeros(FILTER_BITS // 64, np.uint64)
        if hashes is not None:
            h = F.col(hashes.columns[0])
            rows = (hashes.groupBy(F.shiftrightunsigned(h, 6).bitwiseAND(len(self.bits) - 1).alias("place"))
                    .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(63).cast("int"))).alias("bits")).toPandas())
            self.bits[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = self.bits[(hashes >> np.uint64(6)) & np.uint64(len(self.bits) - 1)]
        return (found >> (hashes & np.uint64(63))) & np.uint64(1) == 1
