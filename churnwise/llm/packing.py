"""Packing token sequences into training windows by the sum-of-squares rule."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tokens import default_tokenizer, encoder

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
_BATCH = 512


class SumOfSquaresPacker:
    """Places the tails of documents into windows of ``size`` ids, one at a time.

    ``levels[h]`` counts the open windows filled to h. An item of r ids goes to the level, or to
    a new window, that leaves the smallest sum of squared counts, which keeps windows of every
    fill at hand so that later items complete them. Ties go to the fullest window. The packer
    knows only the open windows, so its memory doesn't grow with the number of items.
    """

    def __init__(self, size: int, first_id: int = 0):
        self.size, self._next = size, first_id
        self.levels = np.zeros(size + 1, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)
        self.space = 0

    def new_window(self) -> int:
        self._next += 1
        return self._next - 1

    def place(self, r: int) -> tuple[int, int]:
        """The window and the offset there of an item of r ids, 0 < r <= size."""
        counts, top = self.levels, self.size - r
        after = counts[r:].copy()
        after[top] = -1  # a full window is closed and counts nothing: its change is 0, not 2n + 1
        change = 2 * (after - counts[: top + 1]) + 2
        change[top] += 1
        change[0] = 2 * counts[r] + 1 if r < self.size else 0
        change[1:][counts[1: top + 1] == 0] = np.iinfo(np.int64).max
        level = top - int(np.argmin(change[::-1]))
        if level:
            window = self._open[level].pop()
            counts[level] -= 1
            self.space -= self.size - level
        else:
            window = self.new_window()
        self._leave(window, level + r)
        return window, level

    def _leave(self, window: int, level: int) -> None:
        if level < self.size:
            self._open[level].append(window)
            self.levels[level] += 1
            self.space += self.size - level

    def close(self) -> Iterator[tuple[int, int]]:
        """The open windows with their fill, fullest first; the packer forgets them."""
        for level in sorted(self._open, reverse=True):
            for window in self._open.pop(level):
                yield window, level
        self.levels[:] = 0
        self.space = 0


def pack_stream(docs: Iterator[tuple[int | None, bytes]], size: int, first_id: int = 0) -> Iterator[tuple]:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) of encoded documents.

    A document fills whole windows of its own and its tail is placed by the sum-of-squares rule.
    A few long documents are held back, just enough to fill the windows that are still open at
    the end, so at most one window of a stream stays partly filled.
    """
    packer, held, held_ids = SumOfSquaresPacker(size, first_id), deque(), 0

    def piece(doc, start, stop, window, offset):
        key, ids = doc
        return key, start, stop - start, ids[4 * start: 4 * stop], len(ids) // 4, window, offset

    def whole(doc, start=0):
        n = len(doc[1]) // 4
        for at in range(start, n - size + 1, size):
            yield piece(doc, at, at + size, packer.new_window(), 0)
        if at := (n - start) % size:
            yield piece(doc, n - at, n, *packer.place(at))

    for doc in docs:
        n = len(doc[1]) // 4
        if n >= size and held_ids < packer.space + size:
            held.append(doc)
            held_ids += n
        else:
            yield from whole(doc)

    start = 0
    for window, level in list(packer.close()):
        while held and level < size:
            n = len(held[0][1]) // 4
            stop = min(n, start + size - level)
            yield piece(held[0], start, stop, window, level)
            level, start = level + stop - start, stop
            if start == n:
                held.popleft()
                start = 0
        if level < size and not held:
            break
    last, level = None, size
    for doc in held:  # what is left runs on from window to window
        n = len(doc[1]) // 4
        while start < n:
            if level == size:
                last, level = packer.new_window(), 0
            stop = min(n, start + size - level)
            yield piece(doc, start, stop, last, level)
            level, start = level + stop - start, stop
        start = 0


def pack_documents(docs: DataFrame, size: int = 1024, end_id: int = 0,
                   tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of at most ``size`` ids.

    Returns one row per piece: doc_id, start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens (with the end id), sequence_id and offset there.
    Each task packs the documents it reads, without a shuffle. Null and empty texts are the end
    id alone; repeated rows and null ids are packed like any other; other columns are ignored;
    an empty table gives no rows.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
        stream = ((key, encode(text) + end) for batch in batches
                  for key, text in zip(batch[0].to_pylist(), map(pa.StringScalar.as_py, batch[1])))
        rows = []
        for row in pack_stream(stream, size, TaskContext.get().partitionId() << 32):
            rows.append(row)
            if len(rows) == _BATCH:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit(""))).mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
