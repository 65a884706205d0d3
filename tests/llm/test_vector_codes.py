"""Vector codes against plain k-means over all distances, with made-up vectors."""

import random

import numpy as np
import pytest

from churnwise.llm.vector_codes import assign, code_text, compress_vectors, neighbour_groups
from churnwise.llm.workspace import Workspace

SCHEMA = "key bigint, vector array<float>"


def _plain(rows, parts, entries, rounds, scale):
    """Every part against every entry in every round, with Python's integers."""
    kept = sorted((k, [int(np.floor(float(np.float32(x)) * scale)) for x in v]) for k, v in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width, codes, errors, books = len(kept[0][1]) // parts, [], [0] * len(kept), []
    for p in range(parts):
        points = [v[p * width:(p + 1) * width] for _, v in kept]
        book = points[:entries]
        for n in range(rounds + 1):
            near = [min((sum((a - b) ** 2 for a, b in zip(x, e)), j) for j, e in enumerate(book)) for x in points]
            if n < rounds:
                for j in range(len(book)):
                    own = [x for x, (_, code) in zip(points, near) if code == j]
                    book[j] = [sum(column) // len(own) for column in zip(*own)] if own else book[j]
        codes.append([code for _, code in near])
        errors = [e + d for e, (d, _) in zip(errors, near)]
        books.append(book)
    return [(k, list(c), e) for (k, _), c, e in zip(kept, zip(*codes), errors)], books


@pytest.mark.parametrize("entries", [3, 40])
def test_codes_are_those_of_plain_kmeans(spark, entries):
    rng = random.Random(entries)
    rows = [(i * 3 - 50, [float(rng.choice([-1, 0, 0.25])) + rng.choice([0, 0.013, rng.gauss(0, 0.1)]) for _ in range(8)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(90)]  # copies and ties
    odd = [(-90, None), (-91, [1.0, None] * 4), (-92, [float("nan")] * 8), (-93, [float("inf")] + [0.0] * 7)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(7)
    got, books = compress_vectors(df, Workspace(spark, "t"), 4, entries, 4, 100)
    expected, plain = _plain(rows, 4, entries, 4, 100)
    assert sorted((r.key, r.codes, r.error) for r in got.collect()) == expected
    assert books.tolist() == plain


def test_bounds_skip_comparisons_but_change_nothing():
    rng = np.random.default_rng(5)
    points = rng.integers(-500, 500, (3000, 6)) // 100 * 100 + rng.integers(-9, 9, (3000, 6))
    history, before, skipped = [points[:64]], None, []
    groups = neighbour_groups(history[0])
    assert sorted(np.concatenate(groups)) == list(range(64))
    for _ in range(8):
        found = assign(points, history, groups, before)
        distances = ((points[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (found.codes == distances.argmin(axis=1)).all() and (found.errors == distances.min(axis=1)).all()
        skipped.append((found.stamps < len(history) - 1).mean())
        before = found
        history.append(np.array([points[found.codes == j].sum(axis=0) // max(1, (found.codes == j).sum())
                                 if (found.codes == j).any() else history[-1][j] for j in range(64)]))
    assert skipped[0] == 0 and skipped[-1] > 0.5


def test_few_and_unfit_vectors(spark):
    empty, books = compress_vectors(spark.createDataFrame([], SCHEMA), Workspace(spark, "t"))
    assert empty.count() == 0 and books.size == 0
    one, books = compress_vectors(spark.createDataFrame([(5, [0.5] * 8)], SCHEMA), Workspace(spark, "t"))
    assert one.select("key", code_text("codes"), "error").collect() == [(5, "00000000", 0)] and books.tolist() == [[[512, 512]]] * 4
    for unfit in ([(1, [0.0] * 6)], [(1, [0.0] * 8), (2, [0.0] * 4)]):
        with pytest.raises(ValueError):
            compress_vectors(spark.createDataFrame(unfit, SCHEMA), Workspace(spark, "t"))
