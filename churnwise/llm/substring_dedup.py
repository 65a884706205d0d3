"""Removal of word passages that an earlier document has too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.hashing import distinct, run_hashes, words
from churnwise.llm.workspace import Workspace

#: Difference cover: for each period, residues of which two always differ by any given amount.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (1, 5, 11, 24, 25, 27)}
_NO_ID = (1 << 63) - 1  # documents without a doc_id count as the last
CLEANED = "doc_id bigint, n_words bigint, n_removed bigint, text string"


class Anchors:
    """Places where texts are compared first.

    Two equal passages of ``window`` words, wherever they lie in their documents, have a pair of
    words at the same place of the passage, within its first ``period`` words, whose positions
    are both in the cover modulo the period. The runs of ``length`` words from there on lie inside
    the passages and are equal. So it is enough to hash such runs at the covered positions.
    """

    def __init__(self, window: int):
        self.window = window
        self.period = max((p for p in COVERS if p <= (2 * window + 2) // 3), default=1)
        self.length = window - self.period + 1
        self._covered = np.isin(np.arange(self.period), COVERS.get(self.period, (0,)))

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors of a text, from the hashes of its words."""
        runs = run_hashes(hashes, self.length)
        at = np.flatnonzero(np.resize(self._covered, len(runs)))
        return at, runs[at]

    def extend(self, at: np.ndarray, n_words: int) -> np.ndarray:
        """Starts of the windows that hold one of the anchors at ``at`` in their first period."""
        n = max(0, n_words - self.window + 1)
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, np.minimum(np.maximum(at - self.period + 1, 0), n), 1)
        np.add.at(change, np.minimum(at + 1, n), -1)
        return np.flatnonzero(np.cumsum(change[:-1]))


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n items lie in a run of ``length`` items from one of ``starts`` on."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:-1]) > 0


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def first_owner(rows: DataFrame, key: str) -> DataFrame:
    """The keys that several documents have, with the smallest of their ids."""
    return (rows.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last"))
            .where("first < last").select(key, "first"))


def remove_repeated_passages(docs: DataFrame, work: Workspace, window: int = 50) -> DataFrame:
    """Remove from each text the words covered by a passage that a smaller doc_id has too.

    A passage is ``window`` consecutive words of one document, compared as they are; words are cut
    at ASCII white space. Returns doc_id, n_words, n_removed and text, the words that stay joined
    by one space. Passages are judged on the texts as given, not on what is left of them.

    Anchors that several documents share show where to look; only the windows around those are
    hashed, and each is compared with the first document that has it. No pairs are built: a
    passage in a third of all documents is one row for each of them, combined before the shuffle.
    A copy of a whole earlier text is found by one hash and needs no windows; texts shorter than a
    passage stay whole.

    Null and empty texts have no words. Rows without a doc_id count as the last; rows with the same
    doc_id are not compared with each other. Other columns are ignored.
    """
    anchors = Anchors(window)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id")).withColumn("digest", F.xxhash64("text"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests, found = batch["id"].to_numpy(), batch["digest"].to_numpy(), []
            for text in batch["text"]:
                hashes = words(text.as_py().encode())[2]
                if len(hashes) < window:  # holds no passage, so even a copy loses nothing
                    found.append(hashes[:0])
                else:
                    found.append(np.append(distinct(anchors.of(hashes)[1]), run_hashes(hashes, len(hashes))))
            sizes = [len(f) for f in found]
            whole = np.zeros(sum(sizes), bool)
            whole[[end - 1 for end, size in zip(np.cumsum(sizes), sizes) if size]] = True
            yield pa.RecordBatch.from_arrays(
                [_signed(np.concatenate([np.zeros(0, np.uint64), *found])), pa.array(np.repeat(ids, sizes)),
                 pa.array(np.repeat(digests, sizes)), pa.array(whole)], names=["anchor", "id", "digest", "whole"])

    rows = texts.mapInArrow(find_anchors, "anchor bigint, id bigint, digest bigint, whole boolean")
    copied = F.max(F.col("whole") & (F.col("first") < F.col("id"))).alias("copied")
    shared = work.store(rows.join(first_owner(rows, "anchor"), "anchor").groupBy("id", "digest")
                        .agg(copied, F.collect_list("anchor").alias("anchors")), "anchors")

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, key, digest, own in zip(*(batch[c] for c in ("text", "id", "digest", "anchors"))):
                hashes = words(text.as_py().encode())[2]
                at, found = anchors.of(hashes)
                at = at[np.isin(found, own.values.to_numpy().view(np.uint64))]
                starts = anchors.extend(at, len(hashes))
                if len(starts):
                    yield pa.RecordBatch.from_arrays(
                        [_signed(run_hashes(hashes, window)[starts]), pa.array(np.full(len(starts), key.as_py())),
                         pa.array(np.full(len(starts), digest.as_py())), pa.array(starts.astype(np.int32))],
                        names=["passage", "id", "digest", "start"])

    rows = work.store(texts.drop("doc_id").join(shared.where("not copied"), ["id", "digest"]).mapInArrow(
        find_windows, "passage bigint, id bigint, digest bigint, start int"), "windows")
    repeated = (rows.join(first_owner(rows, "passage"), "passage").where("first < id")
                .groupBy("id", "digest").agg(F.collect_list("start").alias("starts")))
    copies = shared.where("copied").select("id", "digest", F.array(F.lit(-1)).alias("starts"))
    repeated = work.store(repeated.unionByName(copies), "repeated")
    work.discard("windows")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                parts = text.as_py().encode().split()
                gone = np.zeros(len(parts), bool)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    gone = covered(at, window, len(parts)) if at[0] >= 0 else ~gone
                sizes.append(len(parts))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    parts = [parts[i] for i in np.flatnonzero(~gone)]
                kept.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return texts.join(repeated, ["id", "digest"], "left").select("doc_id", "text", "starts").mapInArrow(remove, CLEANED)
