"""Short codes for vectors: product quantization by exact k-means with norm-of-sum bounds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.workspace import Workspace

#: Entries that share a lower bound. Smaller groups skip more comparisons and take more room.
GROUP = 8
_NONE = np.iinfo(np.int64).max


def neighbour_groups(entries: np.ndarray) -> list[np.ndarray]:
    """Indices of ``entries`` in groups of at most GROUP near ones, each in ascending order."""
    def halve(members: np.ndarray) -> list[np.ndarray]:
        if len(members) <= GROUP:
            return [np.sort(members)]
        centred = entries[members] - entries[members].mean(axis=0)
        along = centred @ np.linalg.svd(centred, full_matrices=False)[2][0] if centred.size else members
        members = members[np.argsort(along, kind="stable")]
        return halve(members[: len(members) // 2]) + halve(members[len(members) // 2:])

    return halve(np.arange(len(entries)))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer points and entries, a row for each point."""
    largest = max(int(np.abs(a).max(initial=0)) for a in (points, entries))
    bound = 4 * largest ** 2 * max(1, points.shape[1])
    if bound >= 1 << 62:
        raise ValueError("components are too large for exact distances of 64 bits")
    kind = np.float64 if bound < 1 << 52 else np.int64  # floats are exact that far, and faster
    points, entries = points.astype(kind), entries.astype(kind)
    cross = points @ entries.T
    return ((points ** 2).sum(axis=1)[:, None] - 2 * cross + (entries ** 2).sum(axis=1)).astype(np.int64)


@dataclass
class Assignment:
    """The nearest entry of each point, and what spares comparisons in later rounds.

    When the codebook of round ``stamps[i, g]`` was in force, no entry of group g but the point's own
    was nearer to point i than ``bounds[i, g]``.
    """

    codes: np.ndarray
    errors: np.ndarray
    bounds: np.ndarray
    stamps: np.ndarray


def assign(points: np.ndarray, history: list[np.ndarray], groups: list[np.ndarray],
           before: Assignment | None = None) -> Assignment:
    """Assign each point to the nearest entry of ``history[-1]``, ties to the lower index.

    ``history`` holds the codebooks of all rounds. Since its bound was set, an entry came nearer by at
    most the norm of its whole displacement. That norm of a sum of steps is less than the sum of
    their norms wherever the entry turned. A group whose bound, less the largest displacement in it,
    exceeds the distance to the point's own entry has no nearer one. All others are compared exactly.
    """
    entries, now, n, every = history[-1], len(history) - 1, len(points), np.arange(len(points))
    group_of = np.zeros(len(entries), np.int64)
    for g, members in enumerate(groups):
        group_of[members] = g
    if before is None:
        bounds, stamps = np.zeros((n, len(groups)), np.float32), np.zeros((n, len(groups)), np.int8)
        unsure = np.ones((n, len(groups)), bool)
    else:
        bounds, stamps = before.bounds.copy(), before.stamps.copy()
        steps = [np.sqrt(((entries - old).astype(float) ** 2).sum(axis=1)) for old in history]
        moved = np.array([[step[members].max() for members in groups] for step in steps])
        own = np.sqrt(((points - entries[before.codes]).astype(float) ** 2).sum(axis=1))
        # bounds are stored in single precision: they must clear the distance by more than its rounding
        unsure = (bounds - moved[stamps, np.arange(len(groups))]) * (1 - 1e-6) <= own[:, None] * (1 + 1e-6)
        unsure[every, group_of[before.codes]] = True
    codes, errors, second = np.zeros(n, np.int64), np.full(n, _NONE), np.full(n, _NONE)
    for g, members in enumerate(groups):
        rows = np.flatnonzero(unsure[:, g])
        found, each = squared_distances(points[rows], entries[members]), np.arange(len(rows))
        at = found.argmin(axis=1)
        least, code = found[each, at], members[at]
        found[each, at] = _NONE
        bounds[rows, g], stamps[rows, g] = np.sqrt(least), now
        nearer = (least < errors[rows]) | ((least == errors[rows]) & (code < codes[rows]))
        won = rows[nearer]
        codes[won], errors[won], second[won] = code[nearer], least[nearer], found[nearer].min(axis=1)
    bounds[every, group_of[codes]] = np.sqrt(second)
    return Assignment(codes, errors, bounds, stamps)


def _lists(rows: np.ndarray) -> pa.ListArray:
    rows = rows.reshape(len(rows), -1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _matrix(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


_STATE = "codes array<bigint>, errors array<bigint>, bounds array<float>, stamps array<tinyint>"


def _assign_all(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``rows`` (key, vector and, from the second round on, the state) with their new state.

    The codebooks in ``history`` have the shape (part, entry, component).
    """
    first, parts = len(history) == 1, len(history[0])
    groups = [neighbour_groups(book) for book in history[0]]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch[1], parts, history[0].shape[2])
            if not first:
                codes, errors, bounds, stamps = (_matrix(column, parts, -1) for column in batch.columns[2:])
            found = [assign(points[:, p], [book[p] for book in history], groups[p], None if first else Assignment(
                codes[:, p, 0], errors[:, p, 0], bounds[:, p], stamps[:, p])) for p in range(parts)]
            state = [_lists(np.stack([getattr(f, name) for f in found], axis=1)) for name in names[2:]]
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], *state], names=names)

    names = ["key", "vector", "codes", "errors", "bounds", "stamps"]
    return rows.mapInArrow(assigned, f"key {rows.schema['key'].dataType.simpleString()}, vector array<bigint>, {_STATE}")


def _means(rows: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """The codebook with each used entry replaced by the mean, rounded down, of the parts assigned to it."""
    parts, entries, width = codebook.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            points = _matrix(batch[0], parts, width)
            slots = _matrix(batch[1], parts) + np.arange(parts) * entries
            np.add.at(sums, slots, np.concatenate([points, np.ones((len(points), parts, 1), np.int64)], axis=2))
        used = np.flatnonzero(sums[:, width])
        place = np.tile(np.arange(width + 1), len(used))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width + 1)), pa.array(place), pa.array(sums[used].ravel())], names=["slot", "place", "total"])

    partial = rows.select("vector", "codes").mapInArrow(summed, "slot bigint, place bigint, total bigint")
    totals = partial.groupBy("slot", "place").agg(F.sum("total")).toPandas().to_numpy(np.int64)  # one row a component
    sums = np.zeros((parts * entries, width + 1), np.int64)
    sums[totals[:, 0], totals[:, 1]] = totals[:, 2]
    used, flat = sums[:, width] > 0, codebook.reshape(-1, width).copy()
    flat[used] = sums[used, :width] // sums[used, width:]
    return flat.reshape(codebook.shape)


def compress_vectors(vectors: DataFrame, work: Workspace, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors in ``vectors`` (key, vector), and the codebooks that they refer to.

    Components become integers, floor(scale * x), so results don't depend on the order of sums. Each
    vector is cut into ``parts`` equal parts, and each part is replaced by the index of the nearest
    entry in the codebook of its position. The codebooks start as the vectors with the smallest keys
    and are improved in ``rounds`` rounds of k-means. Every vector is compared in every round, but
    bounds from earlier rounds skip most comparisons (see :func:`assign`); results are the same.

    Returns key, codes (an index for each part) and error (squared distance over all parts), and an
    array of shape (part, entry, component). Rows without a vector, or with null, NaN or infinite
    components, are left out. With fewer rows than entries, the codebooks are that much smaller; no
    rows give empty ones. Repeated keys are separate rows. Vectors must have one length, a multiple of
    ``parts``, and components below some 10**8 / scale; others end the job with a ValueError.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.col("vector").isNotNull() & whole).select(
        "key", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    rows = work.store(kept, "vectors")
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    lengths = {r[0] for r in rows.select(F.size("vector")).distinct().limit(2).collect()} or {0}
    if len(lengths) > 1 or min(lengths) % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    start = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, min(lengths) // parts)
    history = [start.transpose(1, 0, 2)]
    if not first:
        return rows.select("key", F.array().cast("array<bigint>").alias("codes"), F.lit(0).cast("bigint").alias("error")), history[0]
    before = "vectors"
    for n in range(rounds + 1):
        rows = work.store(_assign_all(rows, history), f"round-{n}")
        work.discard(before)
        before = f"round-{n}"
        if n < rounds:
            history.append(_means(rows, history[-1]))
    return rows.select("key", "codes", F.aggregate("errors", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("error")), history[-1]


def code_text(codes: str | Column) -> Column:
    """Codes as text, two hexadecimal digits each."""
    return F.array_join(F.transform(codes, lambda code: F.lower(F.lpad(F.hex(code), 2, "0"))), "")
