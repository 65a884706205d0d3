"""Near duplicates by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnwise.llm.components import connected_components
from churnwise.llm.hashing import HashFilter
from churnwise.llm.workspace import Workspace

BITS = 64
HASH_SEED = 42
#: Fingerprints whose bits guide the choice of the parts; the choice changes costs, never results.
PLAN_SAMPLE = 1024
#: Most fingerprints of a bucket that are compared in one piece; larger buckets are cut in blocks.
BLOCK = 4096
#: Fingerprints that are compared in the time that one key takes through a shuffle.
COMPARED_PER_KEY = 500


def simhash(text: str, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 if it has no words.

    Words are cut at ASCII white space and A-Z become lower case. A bit is set if it is set in
    over half of the shingles' hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle + 1)]
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, shingle: int = 3, *carried: str) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of each row of ``docs`` (doc_id, text).

    The bigint columns ``carried`` come along.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), shingle) for text in batch[1]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(prints.view(np.int64)), *batch.columns[2:]], names=names)

    names = ["doc_id", "fingerprint", *carried]
    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")), *carried).mapInArrow(
        hashed, ", ".join(f"{name} bigint" for name in names))


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits, each with the most bits that may differ in it.

    If the thresholds t of the parts satisfy sum(t + 1) = distance + 1, two fingerprints within
    ``distance`` are within t in at least one part, so only pairs that meet there are compared. Bits
    that go together in the sample share a part, since they tell little from each other. For each
    number of parts, dynamic programming hands out the distance + 1 units at the least cost: keys
    to look up, plus pairs that are expected to meet.
    """
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits - bits.mean(axis=0)
    together = np.abs(centred.T @ centred)
    best = (float("inf"), [])
    for n_parts in range(1, distance + 2):
        free, parts = list(range(BITS)), []
        for k in range(n_parts):
            part = [free.pop(0)]
            while len(part) < (BITS - k + n_parts - 1) // n_parts and free:
                part.append(free.pop(int(np.argmax(together[np.ix_(part, free)].sum(axis=0)))))
            parts.append(part)
        costs = {0: (0.0, [])}  # units handed out so far: cost and thresholds
        for part in parts:
            own = sample & np.uint64(sum(1 << b for b in part))
            apart = np.bitwise_count(own[:, None] ^ own)[np.triu_indices(len(own), 1)]
            step = {}
            for units in range(distance + 2):
                t, cost = units - 1, 0.0
                if units:
                    keys = sum(comb(len(part), i) for i in range(t + 1))
                    met = (apart <= t).mean() if len(apart) else 0.0
                    cost = total * keys + total ** 2 / 2 * (met + keys / 2.0 ** len(part)) / COMPARED_PER_KEY
                for before, (spent, given) in costs.items():
                    if before + units <= distance + 1 and spent + cost < step.get(before + units, (float("inf"),))[0]:
                        step[before + units] = (spent + cost, [*given, t])
            costs = step
        cost, thresholds = costs[distance + 1]
        if cost < best[0]:
            best = (cost, [(part, t) for part, t in zip(parts, thresholds) if t >= 0])
    return best[1]


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of links that connect what fingerprints within ``distance`` of each other connect."""
    rest, left, right = np.arange(1, len(prints)), [], []
    reached = [0]
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
        if near.any():
            found = rest[near]
            left.append(np.full(len(found), at))
            right.append(found)
            reached.extend(found)
            rest = rest[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(prints: DataFrame, parts: list[tuple[list[int], int]], distance: int) -> DataFrame:
    """Links (a, b) between fingerprints, of which ``prints`` has each once."""
    def signed(bits) -> int:
        return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])

    keys = None
    for k, (part, threshold) in enumerate(parts):
        flips = [signed(c) for i in range(threshold + 1) for c in combinations(part, i)]
        own = prints.select(
            "fingerprint", F.lit(k).alias("part"), F.explode(F.lit(np.array(flips))).alias("flip"))
        own = own.select("fingerprint", "part", (F.col("flip") == 0).alias("exact"),
                         F.col("fingerprint").bitwiseAND(signed(part)).bitwiseXOR(F.col("flip")).alias("key"))
        keys = own if keys is None else keys.unionByName(own)
    sizes = (keys.groupBy("part", "key").agg(F.count("*").alias("size"), F.max("exact").alias("met"))
             .where("met and size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK)))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    buckets = ["part", "key", "low", "high"]
    members = (keys.join(sizes.select("part", "key", "blocks"), ["part", "key"])
               .withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("part", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = rows if kept is None else np.concatenate([kept, rows], axis=1)
            cuts = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)) + 1
            if len(cuts):  # the last bucket may go on in the next batch
                yield _linked(rows[:, : cuts[-1]], cuts[:-1], distance)
                rows = rows[:, cuts[-1]:]
            kept = rows
        if kept is not None:
            yield _linked(kept, np.zeros(0, np.int64), distance)

    return members.repartition(*buckets).sortWithinPartitions(*buckets).mapInArrow(link, "a bigint, b bigint")


def _linked(rows: np.ndarray, cuts: np.ndarray, distance: int) -> pa.RecordBatch:
    prints, a, b = rows[4], [], []
    bounds = np.concatenate([[0], cuts, [len(prints)]])
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start > 1:
            left, right = spanning_links(prints[start:stop].view(np.uint64), distance)
            a.append(prints[start + left])
            b.append(prints[start + right])
    none = np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *x])) for x in (a, b)], names=["a", "b"])


def _components(prints: DataFrame, work: Workspace, distance: int) -> DataFrame:
    """Each fingerprint once, with its component and the smallest doc_id in that (component_id)."""
    nodes = work.store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "nodes")
    total = nodes.count()
    if total < 2:
        return nodes.select("fingerprint", F.col("fingerprint").alias("component"), F.col("first").alias("component_id"))
    sample = nodes.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).select("fingerprint").collect()
    parts = plan_parts(np.array([r[0] for r in sample], np.int64).view(np.uint64), total, distance)
    components = connected_components(_links(nodes, parts, distance), work)
    groups = nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return work.store(groups.join(least, "component").select("fingerprint", "component", "component_id"), "groups")


def near_duplicate_groups(docs: DataFrame, work: Workspace, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of each row of ``docs`` (doc_id, text).

    Fingerprints that differ in at most ``distance`` bits link their documents; component_id is
    the smallest doc_id that links reach. Equal fingerprints are one node, and a bucket returns
    the few links that keep it connected, never its pairs. Texts without words have fingerprint 0
    and are linked like any other. Rows are told apart by their texts, so repeated ids do no harm;
    the component_id is null where no linked row has a doc_id.
    """
    prints = work.store(simhash_fingerprints(docs, shingle), "fingerprints")
    return prints.join(_components(prints, work, distance), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, work: Workspace, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Exactly one row, with all its columns, of each group of near duplicates in ``docs`` (doc_id, text, ...).

    It is the row with the smallest doc_id; rows without one come last. Among rows with the same
    doc_id, or without any, a hash of the text decides. Of rows that have both in common any one stays.
    """
    digest = "digest"
    while digest in docs.columns:
        digest += "_"
    docs = docs.withColumn(digest, F.xxhash64("doc_id", "text"))
    prints = work.store(simhash_fingerprints(docs, shingle, digest), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest, "copies")
    # The first row of each fingerprint is found before the join, so many copies of a text are one row there.
    firsts = (prints.groupBy("fingerprint", "doc_id", digest).agg(F.count("*").alias("copies"))
              .groupBy("fingerprint").agg(F.min(row).alias("row")))
    chosen = work.store(firsts.join(_components(prints, work, distance), "fingerprint")
                        .groupBy("component").agg(F.min("row").alias("row")).select(f"row.{digest}", "row.copies"), "chosen")
    # Most rows stay. A filter of fixed size finds them without a shuffle, and the others meet an exact join.
    other = work.store(prints.select(digest).distinct().join(chosen.where("copies = 1"), digest, "left_anti"), "other")
    wanted = HashFilter(other)
    maybe = F.pandas_udf(lambda digests: pd.Series(wanted.holds(digests.to_numpy(np.int64).view(np.uint64))), "boolean")(digest)
    stay = docs.where(~maybe).unionByName(docs.where(maybe).join(other, digest, "left_anti"))
    several = chosen.where("copies > 1").select(digest)
    if not several.isEmpty():
        stay = stay.unionByName(docs.where(maybe).join(several, digest, "left_semi").dropDuplicates([digest]))
    return stay.drop(digest)
