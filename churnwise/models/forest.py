"""Random forests whose trees are grown side by side.

Rows are kept as bin numbers, one byte a feature. Nodes with many rows are split by histograms that all
tasks add up. As soon as a node has few enough rows, these meet in one task, which grows the rest of that
branch. So each row travels once per tree, and no task holds more than a bounded number of rows.

Sums are those of whole numbers of a small unit. They are exact in any order, so the same rows give the
same trees however they are partitioned.
"""

from __future__ import annotations

import sys
import zlib
from base64 import b64decode, b64encode
from collections.abc import Iterator
from io import BytesIO
from math import ceil, exp, factorial, log2, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.models import boosting

#: Most bins of a feature.
BINS = 32
#: Most rows of a node whose branch one task grows.
ROWS_PER_BRANCH = 2_000_000
#: Rows that a task draws the trees' samples from.
ROWS_PER_TASK = 25_000
#: How likely a row is drawn at most 0, 1, 2... times.
DRAWN = np.cumsum([exp(-1) / factorial(k) for k in range(12)])


class _Settings(HasFeaturesCol, HasLabelCol, HasWeightCol, HasSeed):
    kind = Param(Params._dummy(), "kind", "classifier (of 0 and 1) or regressor", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits between root and leaf", TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "fewest drawn rows of a child", TypeConverters.toInt)
    featureSubsetStrategy = Param(Params._dummy(), "featureSubsetStrategy", "features that a split chooses from: all or sqrt", TypeConverters.toString)


def _chosen(tree: int, nodes: np.ndarray, n_features: int, strategy: str) -> np.ndarray:
    """The features that each of a tree's ``nodes`` may be split by."""
    if strategy == "all":
        return np.broadcast_to(np.arange(n_features), (len(nodes), n_features))
    keys = nodes.astype(np.uint64)[:, None] * np.uint64(n_features) + np.arange(n_features, dtype=np.uint64)
    return np.argsort(boosting._draws(keys, tree), axis=1, kind="stable")[:, :ceil(sqrt(n_features))]


def _histograms(codes: np.ndarray, slopes: list, at: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Sums of the ``slopes`` (drawn rows, weights, weighted labels) by node, chosen feature and bin. ``at`` is each row's node.
    Weights are a number if all rows weigh the same."""
    shape, rows = (*chosen.shape, BINS), np.arange(len(at))
    sums = np.zeros((len(slopes), *shape))
    for k in range(shape[1]):
        same = (chosen[:, k] == chosen[0, k]).all()
        place = at * BINS + (codes[chosen[0, k]] if same else codes[chosen[at, k], rows])
        for total, slope in zip(sums, slopes):
            total[:, k] = np.bincount(place, slope, shape[0] * BINS).reshape(-1, BINS) if np.ndim(slope) else sums[0, :, k] * slope
    return sums


def _best_splits(sums: np.ndarray, chosen: np.ndarray, fewest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature (or -1) and last left bin of each node's best split, and the sums of its two children.

    Less variance of a label of 0 and 1 is also less Gini impurity, so both kinds of forest split alike.
    """
    left = np.cumsum(sums, axis=3)
    both = left[..., -1:]
    right = both - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[2] ** 2 / left[1] + right[2] ** 2 / right[1] - both[2] ** 2 / both[1]
    gain = np.where((left[0] >= fewest) & (right[0] >= fewest), gain, 0).reshape(len(chosen), -1)
    nodes, best = np.arange(len(chosen)), gain.argmax(axis=1)
    k, last = best // BINS, best % BINS
    split = gain[nodes, best] > 1e-12 * both[1, :, 0, 0]
    children = np.stack([left[:, nodes, k, last], right[:, nodes, k, last]], axis=2)
    return np.where(split, chosen[nodes, k], -1), last, children


def _branch(codes: np.ndarray, slopes: list, tree: int, root: int, s: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow the branch of a tree below its node ``root``: features (-1: no split) and last left bins of its nodes,
    level by level, and the mean label of each place at the bottom. Nodes count from 1; those below n are 2n and 2n + 1."""
    depth = s["maxDepth"] + 1 - root.bit_length()
    features, lasts = np.full((1 << depth) - 1, -1, np.int16), np.zeros((1 << depth) - 1, np.uint8)
    values = np.array([slopes[2].sum() / (slopes[1].sum() if np.ndim(slopes[1]) else slopes[0].sum() * slopes[1])])
    alive, at = np.array([0]), np.zeros(codes.shape[1], np.int64)  # nodes of this level that still have rows, and each row's
    for level in range(depth):
        values = np.repeat(values, 2)
        if not len(alive):
            continue
        chosen = _chosen(tree, (root << level) + alive, len(codes), s["featureSubsetStrategy"])
        feature, last, children = _best_splits(_histograms(codes, slopes, at, chosen), chosen, s["minInstancesPerNode"])
        features[(1 << level) - 1 + alive], lasts[(1 << level) - 1 + alive] = feature, last
        split = feature >= 0
        below = (2 * alive[split, None] + [0, 1]).ravel()
        values[below] = (children[2, split] / children[1, split]).ravel()
        kept = np.flatnonzero(split[at])
        if len(kept) < len(at):
            codes, slopes, at = codes[:, kept], [v[kept] if np.ndim(v) else v for v in slopes], at[kept]
        right = codes[feature[at], np.arange(len(at))] > last[at]
        alive, at = below, 2 * (np.cumsum(split) - 1)[at] + right
    return features, lasts, values


def _node(codes: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    """The node that each row reaches by the ``splits`` (feature and last left bin by node) of a tree."""
    node = np.ones(codes.shape[1], np.int64)
    for at in sorted(splits):
        here, (feature, last) = np.flatnonzero(node == at), splits[at]
        node[here] = 2 * at + (codes[feature, here] > last)
    return node


class RandomForest(Estimator, _Settings, DefaultParamsReadable, DefaultParamsWritable):
    """Fits :class:`Forest` to a vector of finite features, a label (0 or 1 for a classifier) and a weight, if a column is named.

    Each tree learns from as many rows as there are, drawn with replacement. Tables without rows are an error.
    """

    def __init__(self, **settings: object):
        super().__init__()
        self._setDefault(kind="regressor", numTrees=100, maxDepth=12, minInstancesPerNode=1, featureSubsetStrategy="all", seed=0)
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> Forest:
        s = {p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)}
        weight = F.col(s["weightCol"]).cast("double") if "weightCol" in s else F.lit(1.0)
        rows = dataset.select(vector_to_array(s["featuresCol"]).alias("x"), F.col(s["labelCol"]).cast("double").alias("y"), weight.alias("w"))
        n, y_sum, low, high, most, n_features = rows.agg(
            F.count("*"), F.sum(F.col("y").cast("decimal(38, 9)")), F.min("y"), F.max("y"), F.max("w"), F.max(F.size("x"))).first()
        if not n:
            raise ValueError("no rows to learn from")
        cuts = boosting._cuts(rows, n_features, BINS)
        shift, spread = 0.0, 1.0
        if s["kind"] == "regressor":  # labels from -1 to 1, so that sums have a known range
            shift = float(y_sum) / n
            spread = max(high - shift, shift - low) or 1.0
        unit = 2.0 ** int(50 - log2(n * max(most, 1.0)))

        def coded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            x = batch[0].flatten().to_numpy().reshape(-1, n_features)
            codes = np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)]).astype(np.uint8)
            y = ((batch[1].to_numpy() - shift) / spread).astype(np.float32)
            return codes, y, batch[2].to_numpy().astype(np.float32), batch[3].to_numpy().view(np.uint64)

        def slopes(times: np.ndarray, y: np.ndarray, w: np.ndarray) -> list:
            drawn, w = times.astype(float), w.astype(float) * unit
            return [drawn, drawn * np.rint(w) if "weightCol" in s else np.rint(unit), drawn * np.rint(w * y)]

        def drawn(codes: np.ndarray, keys: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Rows that a tree sees, how many times, and the node they have reached."""
            times = np.searchsorted(DRAWN, boosting._draws(keys, tree), "right").astype(np.uint8)
            seen = np.flatnonzero(times)
            return seen, times[seen], _node(codes[:, seen], tops[tree])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                codes, y, w, keys = coded(batch)
                for tree in {t for t, _ in large}:
                    seen, times, node = drawn(codes, keys, tree)
                    for root in (r for t, r in large if t == tree):
                        of = np.flatnonzero(node == root)
                        own = seen[of]
                        chosen = _chosen(tree, np.array([root]), n_features, s["featureSubsetStrategy"])
                        sums = _histograms(codes[:, own], slopes(times[of], y[own], w[own]), np.zeros(len(own), np.int64), chosen)
                        totals[tree, root] = totals.get((tree, root), 0) + sums
            for (tree, root), sums in totals.items():
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "root": pa.array([root], pa.int32()), "sums": [sums.tobytes()]})

        def split(parts: pd.DataFrame) -> pd.DataFrame:
            tree, root = int(parts["tree"].iloc[0]), int(parts["root"].iloc[0])
            chosen = _chosen(tree, np.array([root]), n_features, s["featureSubsetStrategy"])
            sums = sum(np.frombuffer(p) for p in parts["sums"]).reshape(3, *chosen.shape, BINS)
            feature, last, children = _best_splits(sums, chosen, s["minInstancesPerNode"])
            return pd.DataFrame({"tree": [tree], "root": [root], "feature": feature, "last": last, "left": children[0, :, 0], "right": children[0, :, 1]})

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes, y, w, keys = coded(batch)
                for tree in range(s["numTrees"]):
                    seen, times, node = drawn(codes, keys, tree)
                    roots = np.unique(node)
                    own = [np.flatnonzero(node == root) for root in roots]
                    yield pa.RecordBatch.from_pydict({
                        "tree": pa.array([tree] * len(roots), pa.int32()), "root": pa.array(roots, pa.int32()),
                        "codes": pa.array([codes[:, seen[i]].tobytes() for i in own], pa.binary()), "times": pa.array([times[i].tobytes() for i in own], pa.binary()),
                        "y": pa.array([y[seen[i]].tobytes() for i in own], pa.binary()), "w": pa.array([w[seen[i]].tobytes() for i in own], pa.binary())})

        def grow(parts: pd.DataFrame) -> pd.DataFrame:
            tree, root = int(parts["tree"].iloc[0]), int(parts["root"].iloc[0])
            codes = np.concatenate([np.frombuffer(p, np.uint8).reshape(n_features, -1) for p in parts["codes"]], axis=1)
            times, y, w = (np.frombuffer(b"".join(parts[c]), kind) for c, kind in (("times", np.uint8), ("y", np.float32), ("w", np.float32)))
            found = _branch(codes, slopes(times, y, w), tree, root, s)
            return pd.DataFrame({"tree": [tree], "root": [root], **{c: [v.tobytes()] for c, v in zip(("features", "lasts", "values"), found)}})

        # executors receive this module's code with the function, so it need not be installed there
        for module in sys.modules[__name__], boosting:
            cloudpickle.register_pickle_by_value(module)
        # equal rows are numbered, so that each is drawn on its own
        rows = (rows.groupBy("x", "y", "w").count().withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
                .select("x", "y", "w", F.xxhash64("x", "y", "copy", F.lit(s["seed"])).alias("key")).repartition(-(-n // ROWS_PER_TASK), "key").persist())
        try:
            tops = [{} for _ in range(s["numTrees"])]
            large = [(tree, 1) for tree in range(s["numTrees"])] if n > ROWS_PER_BRANCH else []
            while large:
                found = rows.mapInArrow(count, "tree int, root int, sums binary").groupBy("tree", "root").applyInPandas(
                    split, "tree int, root int, feature int, last int, left double, right double").collect()
                large = []
                for r in found:
                    if r.feature >= 0:
                        tops[r.tree][r.root] = (r.feature, r.last)
                        large += [(r.tree, 2 * r.root + side) for side, size in enumerate((r.left, r.right))
                                  if size > ROWS_PER_BRANCH and (2 * r.root).bit_length() <= s["maxDepth"]]
            # about a branch a task, so that no core is left with several while others wait
            dealt = rows.mapInArrow(deal, "tree int, root int, codes binary, times binary, y binary, w binary").repartition(
                max(s["numTrees"], -(-s["numTrees"] * n // ROWS_PER_BRANCH)), "tree", "root")
            branches = dealt.groupBy("tree", "root").applyInPandas(
                grow, "tree int, root int, features binary, lasts binary, values binary").collect()
        finally:
            rows.unpersist()
        return self._copyValues(Forest()._set(trees=_joined(tops, branches, cuts, s["maxDepth"], shift, spread)))


def _joined(tops: list[dict], branches: list, cuts: list[np.ndarray], depth: int, shift: float, spread: float) -> str:
    """Whole trees from their first splits and their branches."""
    feature = np.full((len(tops), 1 << depth), -1, np.int16)
    last, value = np.zeros(feature.shape, np.uint8), np.zeros(feature.shape)
    for tree, splits in enumerate(tops):
        for node, (j, upto) in splits.items():
            feature[tree, node], last[tree, node] = j, upto
    for b in branches:
        features, lasts, values = (np.frombuffer(v, kind) for v, kind in ((b.features, np.int16), (b.lasts, np.uint8), (b.values, float)))
        for level in range(depth + 1 - b.root.bit_length()):
            to, own = slice(b.root << level, (b.root + 1) << level), slice((1 << level) - 1, (2 << level) - 1)
            feature[b.tree, to], last[b.tree, to] = features[own], lasts[own]
        start = b.root * len(values) - (1 << depth)
        value[b.tree, start:start + len(values)] = values * spread + shift
    limits = np.full((len(cuts), BINS), np.inf)
    for j, c in enumerate(cuts):
        limits[j, :len(c)] = c
    limit = np.where(feature >= 0, limits[feature, last], np.inf)
    packed = BytesIO()
    np.savez(packed, feature=np.maximum(feature, 0), limit=limit, value=value)
    return b64encode(zlib.compress(packed.getvalue(), 1)).decode()


class Forest(Model, _Settings, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees, complete to their depth; a node that isn't split sends every row to the left.

    Adds ``prediction``, the mean of the trees, and for a classifier ``probability`` (of 0 and of 1).
    """

    trees = Param(Params._dummy(), "trees", "features and limits by node, and leaf values, of each tree", TypeConverters.toString)

    def _arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stored = np.load(BytesIO(zlib.decompress(b64decode(self.getOrDefault("trees")))))
        return stored["feature"], stored["limit"], stored["value"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast(self._arrays())  # bounded by the number and depth of the trees
        depth = self.getOrDefault("maxDepth")

        def means(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            feature, limit, value = shared.value
            for batch in batches:
                x = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, 1))
                rows, out = np.arange(len(x)), np.zeros(len(x))
                for f, upto, leaf in zip(feature, limit, value):
                    node = np.ones(len(x), np.int64)
                    for _ in range(depth):
                        node = 2 * node + (x[rows, f[node]] > upto[node])
                    out += leaf[node - (1 << depth)]
                yield pd.Series(out / len(value))

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        mean = F.pandas_udf(means, "double")(vector_to_array(self.getFeaturesCol()))
        if self.getOrDefault("kind") == "regressor":
            return dataset.withColumn("prediction", mean)
        p = F.col("_p")
        return dataset.withColumn("_p", mean).withColumn("probability", array_to_vector(F.array(1 - p, p))).withColumn(
            "prediction", (p > 0.5).cast("double")).drop("_p")

    def nodes(self) -> pd.DataFrame:
        """One row per node: treeID, id, prediction (of leaves), leftChild and rightChild (-1 in leaves),
        featureIndex and threshold."""
        rows, inner = [], 1 << self.getOrDefault("maxDepth")
        for number, (feature, limit, value) in enumerate(zip(*self._arrays())):
            waiting = [1]
            while waiting:
                node = end = waiting.pop()
                while end < inner and limit[end] == np.inf:
                    end *= 2
                if end >= inner:
                    rows.append((number, node - 1, value[end - inner], -1, -1, -1, 0.0))
                    continue
                # a node that isn't split is its leftmost leaf, so a split node is always its own end
                rows.append((number, node - 1, 0.0, 2 * end - 1, 2 * end, feature[end], limit[end]))
                waiting += [2 * end, 2 * end + 1]
        return pd.DataFrame(rows, columns=["treeID", "id", "prediction", "leftChild", "rightChild", "featureIndex", "threshold"])
