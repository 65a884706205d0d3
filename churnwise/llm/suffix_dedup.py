"""Removal of byte strings that occurred earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.hashing import distinct, run_hashes, string_hashes
from churnwise.llm.substring_dedup import covered, first_owner
from churnwise.llm.workspace import Workspace

#: Bytes of a text that are hashed at a time, so that the arrays stay in the processor's cache.
BLOCK = 1 << 16
#: Rows after which a task hands on what it found.
BATCH_ROWS = 1 << 17
CLEANED = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


class Stretches(NamedTuple):
    """The strings of a text, one from each position, cut into stretches of neighbours."""

    strings: np.ndarray  # hash of each string
    anchors: np.ndarray  # for each stretch: the anchor that its strings share
    whole: np.ndarray  # a hash of all its bytes
    starts: np.ndarray
    sizes: np.ndarray  # number of strings

    def positions(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all strings of the chosen stretches."""
        sizes = self.sizes[chosen]
        return np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - np.cumsum(sizes) + sizes, sizes)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def stretches(text: bytes, length: int) -> Stretches:
    """Cut the strings of ``length`` bytes of a text into stretches.

    The anchor of a string is the least hash of the grams inside it. Neighbours with the same anchor
    are a stretch, of ``length - gram + 1`` strings at most. As anchors depend on the content only,
    equal strings have equal anchors, and repeated text falls into the same stretches but for its ends.
    """
    data, gram = np.frombuffer(text, np.uint8), max(1, length * 2 // 5)
    most = length - gram + 1
    strings, anchors = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for at in range(0, len(data) - length + 1, BLOCK):
        grams, own = string_hashes(data[at: at + BLOCK + length - 1], gram, length)
        strings.append(own)
        anchors.append(_least(grams, most))
    strings, anchors = np.concatenate(strings), np.concatenate(anchors)
    starts = np.flatnonzero(np.append(len(anchors) > 0, anchors[1:] != anchors[:-1])[: len(anchors)])
    sizes = np.diff(np.append(starts, len(anchors)))
    if len(sizes) and sizes.max() > most:  # text that repeats itself at once keeps its anchor for long
        pieces = -(-sizes // most)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        ends = np.repeat(starts + sizes, pieces)
        starts = np.repeat(starts, pieces) + nth * most
        sizes = np.minimum(most, ends - starts)
    # The first and the last string of a stretch overlap, so together they hold all its bytes.
    ends = np.stack([strings[starts], strings[starts + sizes - 1], sizes.astype(np.uint64)])
    return Stretches(strings, anchors[starts], run_hashes(ends, 3)[0], starts, sizes)


def anchors(text: bytes, length: int) -> np.ndarray:
    """The different anchors of a text's stretches, without their strings."""
    data, gram, found = np.frombuffer(text, np.uint8), max(1, length * 2 // 5), [np.zeros(0, np.uint64)]
    for at in range(0, len(data) - length + 1, BLOCK):
        own = _least(string_hashes(data[at: at + BLOCK + length - 1], gram)[0], length - gram + 1)
        found.append(own[np.append(True, own[1:] != own[:-1])])
    return distinct(np.concatenate(found))


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of the values that are among ``wanted``; most others are told by their last bits."""
    if not len(wanted):
        return np.zeros(0, np.int64)
    low, seen = np.uint64(0xFFFF), np.zeros(1 << 16, bool)
    seen[wanted & low] = True
    at = np.flatnonzero(seen[values & low])
    return at[np.isin(values[at], wanted)]


def _repeated_inside(strings: np.ndarray) -> np.ndarray:
    """Starts of the strings that the same text has before."""
    ordered = np.sort(strings)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64)
    at = _among(strings, twice)
    again = np.ones(len(at), bool)
    again[np.unique(strings[at], return_index=True)[1]] = False
    return at[again]


def _rows(found: Iterator[tuple], *names: str) -> Iterator[pa.RecordBatch]:
    """Rows of the hashes found in each text, after its id; many short texts share a batch."""
    held, n = [], 0
    for key, *hashes in found:
        held.append([*(h.view(np.int64) for h in hashes), np.full(len(hashes[0]), key)])
        n += len(hashes[0])
        if n >= BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=[*names, "id"])
            held, n = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=[*names, "id"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for text, key in zip(batch["text"], batch["id"].to_pylist()):
            yield key, text.as_py().encode()


def _hashes(found: pa.Scalar) -> np.ndarray:
    return found.values.to_numpy().view(np.uint64) if found.is_valid else np.zeros(0, np.uint64)


def remove_repeated_strings(docs: DataFrame, work: Workspace, length: int = 100) -> DataFrame:
    """Remove from each text the bytes covered by a string of ``length`` bytes that starts earlier too.

    Earlier means in a document with a smaller doc_id, or before in the same one. Strings are compared
    as UTF-8 bytes within documents and judged on the texts as given. Returns doc_id, n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept, the bytes that stay, which may cut a character.

    Texts are cut in stretches at places that depend on the content. Stretches whose anchor only one
    document has can't repeat elsewhere and go no further. Of equal stretches all but those of the
    first document are removed. What is left are different stretches with a common anchor, mostly
    at the ends of repeated text: only there single strings are compared. Every step finds the first
    owner of a hash by a minimum, which is combined before the shuffle, so text in a third of all
    documents builds no large group. Repeats inside a text are found where the text is.

    Null and empty texts have no bytes. Rows with the same doc_id are not compared with each other.
    Rows without a doc_id come last, in the order of a hash of their texts.
    """
    last = F.shiftright(F.xxhash64("text"), 2).bitwiseAND((1 << 61) - 1) + F.lit((1 << 63) - (1 << 61))
    texts = (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("id", F.coalesce("doc_id", last)))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows(((key, anchors(text, length)) for key, text in _texts(batches)), "anchor")

    def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = ((key, stretches(text, length)) for key, text in _texts(batches))
        return _rows(((key, cut.anchors, cut.whole) for key, cut in cuts), "anchor", "stretch")

    common = first_owner(texts.mapInArrow(find_anchors, "anchor bigint, id bigint"), "anchor").select("anchor")
    rows = work.store(texts.mapInArrow(find_stretches, "anchor bigint, stretch bigint, id bigint").join(common, "anchor"), "stretches")

    kinds = rows.groupBy("anchor", "stretch").agg(F.min("id").alias("first"))
    several = kinds.groupBy("anchor").agg((F.count("*") > 1).alias("several"))
    judged = rows.join(kinds.join(several, "anchor"), ["anchor", "stretch"])
    later = F.col("id") > F.col("first")
    judged = work.store(judged.where(later | F.col("several")).groupBy("id").agg(
        F.collect_set(F.when(later, F.col("stretch"))).alias("repeated"),
        F.collect_set(F.when(~later, F.col("stretch"))).alias("unsure")), "judged")
    work.discard("stretches")

    def find_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for text, key, unsure in zip(batch["text"], batch["id"].to_pylist(), batch["unsure"]):
                    cut = stretches(text.as_py().encode(), length)
                    yield key, cut.strings[cut.positions(_among(cut.whole, _hashes(unsure)))]
        return _rows(found(), "string")

    strings = work.store(texts.join(judged.where(F.size("unsure") > 0), "id").select("text", "id", "unsure")
                         .mapInArrow(find_strings, "string bigint, id bigint"), "strings")
    repeated = work.store(strings.join(first_owner(strings, "string"), "string").where(later)
                          .groupBy("id").agg(F.collect_set("string").alias("strings")), "repeated")
    work.discard("strings")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, whole, single in zip(batch["text"], batch["repeated"], batch["strings"]):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                cut = stretches(data.tobytes(), length)
                at = _among(cut.whole, _hashes(whole))
                ones = np.concatenate([_among(cut.strings, _hashes(single)), _repeated_inside(cut.strings)])
                gone = covered(np.concatenate([cut.starts[at], ones]),
                               np.concatenate([cut.sizes[at], np.ones(len(ones), np.int64)]) + length - 1, len(data))
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(len(gone) and gone[0])
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*out))],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = judged.select("id", "repeated").join(repeated, "id", "full")
    return texts.join(found, "id", "left").select("doc_id", "text", "repeated", "strings").mapInArrow(remove, CLEANED)
