"""Document fingerprints from prefix polynomial hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.hashing import run_hashes
from churnwise.llm.workspace import Workspace

PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
SPAN = 16  # code points in a span of the sketch
SKETCH = 64  # spans that a fingerprint keeps
_TABLE = 1 << 16


@lru_cache(maxsize=4)
def _small_powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    for i in range(1, n):
        out[i] = int(out[i - 1]) * base % PRIME
    return out


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo PRIME."""
    low = _small_powers(base, _TABLE)
    if n <= _TABLE:
        return low[:n]
    high = np.array([pow(base, i, PRIME) for i in range(0, n, _TABLE)], np.uint64)
    return (high[:, None] * low % np.uint64(PRIME)).ravel()[:n]


class PrefixHashes:
    """Hashes of all prefixes of a text, from which the hash of any span follows at once.

    The hash of a prefix is the sum of code point number i times base^i modulo a prime. A span is
    the difference of two prefixes divided by the power at its start, so equal spans have equal
    hashes wherever they stand. Two bases make 62 bits.
    """

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length, prime = len(points), np.uint64(PRIME)
        self._prefixes = [np.concatenate([[np.uint64(0)], np.cumsum(points * _powers(base, len(points)) % prime) % prime])
                          for base in BASES]

    def spans(self, length: int) -> np.ndarray:
        """Hash of the span of ``length`` code points from each position on."""
        n, prime = self.length - length + 1, np.uint64(PRIME)
        parts = [(p[length:] + prime - p[:n]) * _powers(pow(base, -1, PRIME), n) % prime
                 for base, p in zip(BASES, self._prefixes)]
        return parts[0] << np.uint64(31) | parts[1]

    def span(self, start: int, stop: int) -> tuple[int, ...]:
        return tuple((int(p[stop]) - int(p[start])) * pow(base, -start, PRIME) % PRIME
                     for base, p in zip(BASES, self._prefixes))

    def common_extension(self, other: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
        """How far the texts agree from the two positions on, by binary search."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def sketch(hashes: PrefixHashes) -> np.ndarray:
    """The SKETCH smallest mixed hashes of the spans of a text, as 32-bit integers in order."""
    if not hashes.length:
        return np.zeros(0, np.uint32)
    spans = hashes.spans(min(SPAN, hashes.length))
    mixed = (run_hashes(np.stack([spans, spans]), 2)[0] >> np.uint64(32)).astype(np.uint32)
    if len(mixed) > 8 * SKETCH:
        few = np.unique(mixed[mixed <= np.partition(mixed, 4 * SKETCH)[4 * SKETCH]])
        if len(few) >= SKETCH:
            return few[:SKETCH]
    return np.unique(mixed)[:SKETCH]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of their spans that two texts have in common, from 0 to 1."""
    if not len(a) and not len(b):
        return 1.0
    both = np.union1d(a, b)[:SKETCH]
    jaccard = np.isin(both, np.intersect1d(a, b)).mean()
    return float(2 * jaccard / (1 + jaccard))


def written(sketched: np.ndarray) -> str:
    return sketched.astype(">u4").tobytes().hex()


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, common_start bigint")
_NAMES = [part.split()[0] for part in RESULT.split(", ")]


def _compared(key: int | None, text: str, own: tuple, following: str, after: tuple) -> tuple:
    changed = edited_text(text, following)
    hashes = PrefixHashes(changed)
    third = sketch(hashes)
    return (key, len(text), hashlib.sha256(changed.encode()).hexdigest(), written(own[1]), written(third),
            likeness(own[1], third), likeness(own[1], after[1]), own[0].common_extension(hashes))


def _read(text: str) -> tuple:
    hashes = PrefixHashes(text)
    return hashes, sketch(hashes)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "n_chars": pa.int64(), "common_start": pa.int64(), "part": pa.int32(),
             "near_edited": pa.float64(), "near_next": pa.float64()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows))], names=names)


def compare_with_edits(docs: DataFrame, work: Workspace) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text), its successor and an edited version of it.

    The successor is the next text in ascending order of doc_id (of the last, the first); the edited
    version has half of it. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next (likenesses of the fingerprints) and common_start, the number of code points
    until the edited text differs.

    Texts are sorted across tasks once; each task compares neighbours and hands on only its first and
    last text, which meet in a second small step. Null and empty texts have an empty fingerprint, equal
    to each other's. Rows without a doc_id come first, equal ids in the order of their texts.
    """
    names = [*_NAMES, "part", "edge", "text"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, rows = TaskContext.get().partitionId(), None, []
        blank = (None,) * (len(_NAMES) - 1)
        for batch in batches:
            for key, text in zip(batch[0].to_pylist(), map(pa.StringScalar.as_py, batch[1])):
                own = _read(text)
                if last:
                    rows.append((*_compared(*last, text, own), part, None, None))
                else:
                    rows.append((key, *blank, part, "first", text))
                last = (key, text, own)
            if rows:
                yield _batch(rows, names)
                rows = []
        if last:
            yield _batch([(last[0], *blank, part, "last", last[1])], names)

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    compared = work.store(ordered.mapInArrow(compare, f"{RESULT}, part int, edge string, text string"), "compared")

    firsts = compared.where("edge = 'first'").select("part", F.col("text").alias("following"))
    parts = firsts.select("part", F.coalesce(  # one row for each task
        F.lead("part").over(Window.orderBy("part")),
        F.min("part").over(Window.orderBy("part"))).alias("next"))
    seams = (compared.where("edge = 'last'").select("part", "doc_id", "text").join(parts, "part")
             .join(firsts.withColumnRenamed("part", "next"), "next").select("doc_id", "text", "following"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compared(key, text, _read(text), after, _read(after)) for key, text, after in zip(
                *(c.to_pylist() for c in batch))]
            if rows:
                yield _batch(rows, _NAMES)

    return compared.where("edge is null").select(*_NAMES).unionByName(seams.mapInArrow(join, RESULT))
