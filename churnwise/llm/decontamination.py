"""Benchmark items that leaked into documents, found within a small edit distance."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.hashing import run_hashes, words
from churnwise.llm.workspace import Workspace

#: An item and a passage match if at most this share of the item's words is edited.
EDITED = 0.2
#: Items that one pass over the documents looks for; more take more passes.
ITEMS_PER_PASS = 20_000
#: Random walks for each window, keys drawn from each walk, and places in a key. At an edited share of 0.2 a
#: single key matches in about one case of twelve or more, so 96 keys miss less than one in a thousand.
WALKS, KEYS, PLACES = 12, 8, 2

_SEPARATORS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: Characters of scripts that put no spaces between words (Thai to Tibetan, Burmese, Khmer, kana, Han), and their punctuation.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30fa\u30fc-\u30ff\u3400-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff])|[\u3000-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
_MAYBE_UNSPACED = re.compile("[\u0e00-\u1fff\u3000-\U0003ffff]")  # includes them all and is quicker to search
LEAK = "array<struct<item_id:bigint,start:int,words:int,edits:int>>"


def _word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of a text without case and punctuation.

    In scripts that put no spaces between words, each character counts as a word.
    """
    if not text.isascii() and _MAYBE_UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", text)
    return words(text.lower().encode().translate(_SEPARATORS))[2]


def _top_bits(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(63)).astype(np.int64)


class Walks:
    """CGK embedding: random walks that turn edit distance into Hamming distance.

    A walk copies the word it stands on at each step and moves on or stays by a random bit that
    depends on the step and the word. Walks over two sequences fall into step again soon after an
    edit, so most of their places agree if few words are edited. Only the places that the keys
    sample are kept.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self._odd = rng.integers(1, 1 << 63, (1024, WALKS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._places = rng.random((WALKS, KEYS, PLACES))
        self._mix = rng.integers(1, 1 << 63, (WALKS, KEYS, PLACES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Bit-sampling keys of windows of equal length: an array (windows, WALKS * KEYS)."""
        n, length = windows.shape
        steps = 2 * length  # a walk reaches the end after about as many
        at = np.zeros((n, WALKS), np.int64)
        seen = np.empty((steps, n, WALKS), np.uint64)
        padded = np.concatenate([windows, np.zeros((n, 1), np.uint64)], axis=1)
        rows = np.arange(n)[:, None]
        for step in range(steps):
            seen[step] = padded[rows, at]
            at = np.minimum(at + _top_bits(seen[step] * self._odd[step % 1024]), length)
        places = (self._places * 0.8 * steps).astype(np.int64)  # few walks have ended there
        sampled = seen[places, :, np.arange(WALKS)[:, None, None]]  # (WALKS, KEYS, PLACES, n)
        mixed = (sampled * self._mix[..., None]) ^ (sampled >> np.uint64(31))
        keys = mixed.sum(axis=2, dtype=np.uint64) + np.arange(WALKS * KEYS, dtype=np.uint64).reshape(WALKS, KEYS, 1)
        keys[(sampled == 0).any(axis=2)] = 0  # no key: past the end, all walks agree
        return keys.reshape(WALKS * KEYS, n).T


def closest_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Edit distance of ``item`` to the passage of ``text`` nearest to it, and that one's start and end."""
    columns = np.arange(len(text) + 1)
    best, origin = np.zeros(len(text) + 1, np.int64), columns
    for i, word in enumerate(item, 1):
        changed, dropped = best[:-1] + (text != word), best + 1
        row = np.concatenate([[i], np.minimum(changed, dropped[1:])])
        start = np.concatenate([[0], np.where(changed <= dropped[1:], origin[:-1], origin[1:])])
        # A word inserted in the text costs one more than the best entry to the left.
        left = np.minimum.accumulate((row - columns) * (len(text) + 1) + columns) % (len(text) + 1)
        best, origin = row[left] + columns - left, start[left]
    end = int(np.argmin(best))
    return int(best[end]), int(origin[end]), end


class LeakFinder:
    """Finds benchmark items in texts.

    Each item is cut in one seed more than it may have edits, so one seed survives in any match:
    seeds, and enough words of the item around them, tell where item-sized windows are worth
    embedding. Neither test loses a match. The keys of those windows are looked
    up among the keys of all items, and an exact edit distance decides. Items of fewer than five words
    may have no edits, so only exact copies of them count. Items without words are never found.
    """

    def __init__(self, items: list[tuple[int, str]]):
        hashed = [(key, _word_hashes(text)) for key, text in items]
        self._items = [(key, h) for key, h in hashed if len(h)]
        self._vocabularies = [frozenset(h.tolist()) for _, h in self._items]
        self._walks = Walks()
        seeds: dict[int, list[tuple[int, int, int]]] = {}
        keys = []
        by_length: dict[int, list[int]] = {}
        for i, (_, h) in enumerate(self._items):
            by_length.setdefault(len(h), []).append(i)
            cuts = np.linspace(0, len(h), int(len(h) * EDITED) + 2).astype(int)
            for a, b in zip(cuts[:-1], cuts[1:]):
                seeds.setdefault(b - a, []).append((int(run_hashes(h[a:b], b - a)[0]), i, a))
        for length, own in by_length.items():
            found = self._walks.keys(np.stack([self._items[i][1] for i in own]))
            keys += [(int(k), i) for i, row in zip(own, found) for k in row if k]
        self._keys = np.array(sorted(keys), np.dtype("u8,i8")) if keys else np.zeros(0, np.dtype("u8,i8"))
        self._seeds = {n: np.unique(np.array(s, np.dtype("u8,i8,i8"))) for n, s in seeds.items()}
        self._filters = {n: np.bincount((s["f0"] & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16) > 0
                         for n, s in self._seeds.items()}

    def _enough(self, i: int, text: np.ndarray, start: int) -> bool:
        """Whether the words around a window include as many of item ``i`` as a match keeps."""
        length = len(self._items[i][1])
        spare = int(length * EDITED)
        around = text[max(0, start - spare): start + length + spare].tolist()
        return sum(map(self._vocabularies[i].__contains__, around)) >= length - spare

    def _windows(self, text: np.ndarray) -> dict[int, np.ndarray]:
        """Starts of the windows to embed, for each window length."""
        found: dict[int, list[np.ndarray]] = {}
        for n, seeds in self._seeds.items():
            runs = run_hashes(text, n)
            at = np.flatnonzero(self._filters[n][(runs & np.uint64(0xFFFF)).astype(np.int64)])
            low, high = (np.searchsorted(seeds["f0"], runs[at], side) for side in ("left", "right"))
            for position, a, b in zip(at[low < high], low[low < high], high[low < high]):
                for _, i, offset in seeds[a:b].tolist():
                    length, start = len(self._items[i][1]), int(position) - offset
                    spare = int(length * EDITED)
                    if self._enough(i, text, start):
                        found.setdefault(length, []).append(np.arange(start - spare, start + spare + 1))
        return {length: np.unique(np.concatenate(s)) for length, s in found.items()}

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Leaks in a text: item, first word, number of words and edits, the nearest one of each place."""
        hashes = _word_hashes(text)
        candidates = set()
        for length, starts in self._windows(hashes).items():
            padded = np.concatenate([np.zeros(length, np.uint64), hashes, np.zeros(length, np.uint64)])
            starts = starts[(starts > -length) & (starts < len(hashes))]
            for some in np.array_split(starts, len(starts) // 1024 + 1):
                keys = self._walks.keys(padded[some[:, None] + length + np.arange(length)])
                low, high = (np.searchsorted(self._keys["f0"], keys, side) for side in ("left", "right"))
                for row, column in zip(*np.nonzero(low < high)):
                    for i in self._keys["f1"][low[row, column]: high[row, column]].tolist():
                        candidates.add((i, int(some[row])))
        leaks, checked = [], {}
        for i, start in sorted(candidates):
            key, item = self._items[i]
            if start < checked.get(i, -len(item)):
                continue  # inside the stretch that was just compared
            spare = int(len(item) * EDITED)
            if not self._enough(i, hashes, start):
                continue
            a, b = max(0, start - spare), min(len(hashes), start + 2 * len(item) + spare)
            found = self._passages(item, hashes, a, b)
            leaks += [(key, *passage) for passage in found]
            checked[i] = sum(found[-1][:2]) if found else start + len(item)
        return leaks

    @staticmethod
    def _passages(item: np.ndarray, text: np.ndarray, a: int, b: int) -> list[tuple[int, int, int]]:
        """Matches of ``item`` in text[a:b] up to its nearest one: first word, number of words and edits."""
        spare, found = int(len(item) * EDITED), []
        while b - a >= len(item) - spare:
            edits, first, end = closest_passage(item, text[a:b])
            if edits > spare:
                break
            found.append((a + first, end - first, edits))
            b = a + first  # a less exact match may come before the nearest one
        return found[::-1]


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block = []
    for row in benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null").toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_PER_PASS:
            yield block
            block = []
    if block:
        yield block


def _search(sent: Broadcast) -> Callable[[Column | str], Column]:
    """Column function that finds the leaks in texts with a broadcast finder."""
    def find(texts: pd.Series) -> pd.Series:
        finder, names = sent.value, ("item_id", "start", "words", "edits")
        return pd.Series([[dict(zip(names, leak)) for leak in finder.find(text or "")] for text in texts], dtype=object)

    return F.pandas_udf(find, LEAK)


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str) -> DataFrame:
    """``docs`` with the leaks in ``text`` as an array in ``column``, without a shuffle.

    ``benchmark`` (item_id, text) is the set of queries; it is sent to the executors in blocks of a
    fixed size, each of which reads the texts once. A pass is stored and its block given up before the
    next is sent, so memory doesn't grow with the benchmark; the last pass is left to the caller. Every leak is a struct of item_id, start (its
    first word, counted without punctuation), words and edits. Null and empty texts have none.
    """
    work, sent = Workspace(docs.sparkSession, "leaks"), None
    found = docs.withColumn(column, F.array().cast(LEAK))
    for k, block in enumerate(_item_blocks(benchmark)):
        if sent:
            found = work.store(found, f"pass-{k}")
            sent.destroy()
            if k > 1:
                work.discard(f"pass-{k - 1}")
        sent = docs.sparkSession.sparkContext.broadcast(LeakFinder(block))
        found = found.withColumn(column, F.concat(column, _search(sent)("text")))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per leak in ``docs`` (doc_id, text): doc_id, item_id, start, words and edits."""
    return with_leaks(docs.select("doc_id", "text"), benchmark, "leaks").select("doc_id", F.inline("leaks"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item."""
    column = "leaks"
    while column in docs.columns:
        column += "_"
    return with_leaks(docs, benchmark, column).where(F.size(column) == 0).drop(column)
