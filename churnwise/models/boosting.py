"""Second-order gradient boosting over distributed histograms.

Each tree is grown from sums of gradients and curvatures per feature bin. One barrier stage fits all
trees: every task keeps its rows as bin numbers (a byte a feature), adds up its own histogram
and shares only that with the others, so traffic depends on bins and tasks, not on rows. Spark starts
the stage again if an executor is lost.

Gradients count as whole numbers of a small unit. Their sums are exact in any order, so the same rows
give the same trees however they are partitioned.
"""

from __future__ import annotations

import json
import sys
from base64 import b64decode, b64encode
from collections.abc import Iterator
from math import log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import BarrierTaskContext, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bins of a feature.
BINS = 256
#: Rows from which on another task helps, since each exchange between tasks takes Spark a second, and
#: most tasks, since each of them reads the histograms of all.
ROWS_PER_TASK, MOST_TASKS = 2_000_000, 32
#: Added to the curvature of a leaf, and the least curvature of a child.
SMOOTHING, LEAST_CURVATURE = 1.0, 1.0


class _Settings(HasFeaturesCol, HasLabelCol, HasMaxIter, HasStepSize, HasSeed):
    loss = Param(Params._dummy(), "loss", "logistic or squared", TypeConverters.toString)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits between root and leaf", TypeConverters.toInt)
    rowShare = Param(Params._dummy(), "rowShare", "share of rows that each tree sees", TypeConverters.toFloat)
    featureShare = Param(Params._dummy(), "featureShare", "share of features that each tree sees", TypeConverters.toFloat)


def _cuts(x: DataFrame, n_features: int, bins: int = BINS) -> list[np.ndarray]:
    """Upper limits of each feature's bins but the last, of about equal row counts.

    Values are first counted in cells that are fine near 0 and 0.5 % wide far from it, so what the
    driver reads depends on the range of the values, not on the number of rows.
    """
    cells = (x.select(F.posexplode("x").alias("j", "value")).groupBy("j", F.floor(F.asinh(F.col("value") * 100) * 200).alias("cell"))
             .agg(F.count("*").alias("n"), F.max("value").alias("value")).toPandas().sort_values(["j", "value"]))
    found = []
    for j in range(n_features):
        own = cells[cells["j"] == j]
        values, upto = own["value"].to_numpy() + 0.0, own["n"].cumsum().to_numpy()
        if len(values) > bins:
            values = values[np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, bins + 1) / bins))]
        found.append(values[:-1])
    return found


def _draws(keys: np.ndarray, tree: int) -> np.ndarray:
    """A number from 0 to 1 for each key, new for each tree."""
    with np.errstate(over="ignore"):
        h = keys + np.uint64(tree + 1) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return (h ^ (h >> np.uint64(31))) / 2.0 ** 64


def _total(values: np.ndarray) -> np.ndarray:
    """The sum of the tasks' ``values``."""
    tasks = BarrierTaskContext.get()
    if len(tasks.getTaskInfos()) == 1:
        return values
    return sum(np.frombuffer(b64decode(part)) for part in tasks.allGather(b64encode(values.tobytes()).decode())).reshape(values.shape)


def _best_splits(sums: np.ndarray, first: np.ndarray, last: np.ndarray, n_chosen: int, unit: float) -> tuple[np.ndarray, np.ndarray]:
    """For each node the place in the joint histogram after which it is best split, or -1, and the sums of its two children.

    ``sums`` holds gradients and curvatures by node and place, for ``n_chosen`` features; ``first`` and
    ``last`` tell where the feature of each place starts and ends.
    """
    upto = np.concatenate([np.zeros((*sums.shape[:2], 1)), np.cumsum(sums, axis=2)], axis=2)
    left, both = upto[..., 1:] - upto[..., first], upto[..., last + 1] - upto[..., first]
    right = both - left

    def worth(part: np.ndarray) -> np.ndarray:
        return part[0] ** 2 / (part[1] + SMOOTHING * unit)

    gain = worth(left) + worth(right) - worth(both)
    gain[(left[1] < LEAST_CURVATURE * unit) | (right[1] < LEAST_CURVATURE * unit)] = 0
    nodes, best = np.arange(len(gain)), gain.argmax(axis=1)
    split, whole = gain[nodes, best] > 1e-9 * unit, sums.sum(axis=2) / n_chosen
    ours = np.where(split, left[:, nodes, best], whole)
    return np.where(split, best, -1), np.stack([ours, whole - ours], axis=2).reshape(2, -1)


def _counted(codes: np.ndarray, slopes: list, at: np.ndarray, nodes: int, bins: int) -> np.ndarray:
    """Sums of the ``slopes`` by node and bin. A slope that all rows share is a number."""
    place = at * bins + codes
    return np.stack([np.bincount(place, v, nodes * bins) if np.ndim(v) else np.bincount(place, minlength=nodes * bins) * v
                     for v in slopes]).reshape(-1, nodes, bins)


def _grow(codes: np.ndarray, keys: np.ndarray, y: np.ndarray, cuts: list[np.ndarray], start: float, unit: float, s: dict) -> Iterator[dict]:
    """The trees, one by one. ``codes`` holds the bin of each row, by feature.

    Features of two bins are counted eight at a time. Below the root only one child of each node is counted;
    the other has the rest of its parent's sums, which are exact.
    """
    n_features, n = codes.shape
    sizes = np.array([len(c) + 1 for c in cuts])
    starts, width, rows = np.cumsum(sizes) - sizes, int(sizes.sum()), np.arange(n)
    owner = np.repeat(np.arange(n_features), sizes)
    first, last = starts[owner], (starts + sizes - 1)[owner]
    margin = np.full(n, start)
    pairs = np.flatnonzero(sizes == 2)
    groups = [pairs[i:i + 8] for i in range(0, len(pairs), 8)]
    joint = [np.packbits(codes[group], axis=0, bitorder="little")[0] for group in groups]
    bits = np.arange(256)[:, None] >> np.arange(8) & 1
    for tree in range(s["maxIter"]):
        order = np.random.default_rng([s["seed"], tree]).permutation(n_features)
        chosen = order[:max(1, round(s["featureShare"] * n_features))]
        drawn = np.flatnonzero(_draws(keys, tree) < s["rowShare"])
        if s["loss"] == "logistic":
            p = 1 / (1 + np.exp(-margin[drawn]))
            slopes = [np.rint((p - y[drawn]) * unit), np.rint(p * (1 - p) * unit)]
        else:
            slopes = [np.rint((margin[drawn] - y[drawn]) * unit), unit]
        single = [(j, codes[j, drawn]) for j in chosen if sizes[j] != 2]
        several = [(group, both[drawn]) for group, both in zip(groups, joint) if np.isin(group, chosen).any()]
        node, features, limits = np.zeros(n, np.int64), [], []
        for level in range(s["maxDepth"]):
            at, own, now, nodes = node[drawn], slice(None), slopes, 1
            if level:
                fewer, nodes = (h[::2] > h[1::2]).astype(np.int64), 1 << (level - 1)
                own = np.flatnonzero((at & 1) == fewer[at >> 1])
                at, now = at[own] >> 1, [v[own] if np.ndim(v) else v for v in slopes]
            sums = np.zeros((2, nodes, width))
            for j, bins in single:
                sums[:, :, starts[j]:starts[j] + sizes[j]] = _counted(bins[own], now, at, nodes, sizes[j])
            for group, bins in several:
                counts = _counted(bins[own], now, at, nodes, 256)
                for k, j in enumerate(group):
                    if j in chosen:
                        sums[:, :, starts[j] + 1] = counts @ bits[:, k].astype(float)
                        sums[:, :, starts[j]] = counts.sum(2) - sums[:, :, starts[j] + 1]
            sums = _total(sums)
            if level:
                counted, sums = sums, np.repeat(whole, 2, axis=1)
                which = 2 * np.arange(nodes) + fewer
                sums[:, which], sums[:, which ^ 1] = counted, whole - counted
            whole = sums
            best, (g, h) = _best_splits(sums, first, last, len(chosen), unit)
            split = best >= 0
            feature = np.where(split, owner[best], 0)
            upto = np.where(split, best - starts[feature], 255)
            node = 2 * node + (codes[feature[node], rows] > upto[node])
            features += feature.tolist()
            limits += [float(cuts[j][b]) if found else float("inf") for j, b, found in zip(feature, upto, split)]
        values = -s["stepSize"] * g / (h + SMOOTHING * unit)
        margin += values[node]
        yield {"feature": features, "limit": limits, "value": values.tolist()}


class GradientBoosting(Estimator, _Settings, DefaultParamsReadable, DefaultParamsWritable):
    """Fits :class:`BoostedTrees` to a vector of finite features and a label (0 or 1 for the logistic loss).

    Equal rows are drawn together. Tables without rows are an error.
    """

    def __init__(self, **settings: object):
        super().__init__()
        self._setDefault(maxIter=100, stepSize=0.1, seed=0, loss="squared", maxDepth=4, rowShare=1.0, featureShare=1.0)
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> BoostedTrees:
        s = {p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)}
        rows = dataset.select(vector_to_array(s["featuresCol"]).alias("x"), F.col(s["labelCol"]).cast("double").alias("y"))
        n, y_sum, low, high, n_features = rows.agg(
            F.count("*"), F.sum(F.col("y").cast("decimal(38, 9)")), F.min("y"), F.max("y"), F.max(F.size("x"))).first()
        if not n:
            raise ValueError("no rows to learn from")
        cuts, mean = _cuts(rows, n_features), float(y_sum) / n
        if s["loss"] == "logistic":
            p = min(max(mean, 1e-6), 1 - 1e-6)
            shift, spread, start = 0.0, 1.0, log(p / (1 - p))
        else:  # labels from -1 to 1, so that gradients have a known range
            shift, spread, start = mean, max(high - mean, mean - low) or 1.0, 0.0
        unit = 2.0 ** int(50 - log2(n * n_features))  # sums of all features' gradients stay below 2**53

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes, keys, labels = [np.zeros((n_features, 0), np.uint8)], [np.zeros(0, np.uint64)], [np.zeros(0)]
            for batch in batches:
                x = batch[0].flatten().to_numpy().reshape(-1, n_features)
                codes.append(np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)]).astype(np.uint8))
                labels.append((batch[1].to_numpy() - shift) / spread)
                keys.append(batch[2].to_numpy().view(np.uint64))
            trees = list(_grow(np.concatenate(codes, axis=1), np.concatenate(keys), np.concatenate(labels), cuts, start, unit, s))
            if BarrierTaskContext.get().partitionId() == 0:
                yield pa.RecordBatch.from_arrays([pa.array([json.dumps(trees)])], names=["trees"])

        # executors receive this module's code with the function, so it need not be installed there
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        tasks = min(-(-n // ROWS_PER_TASK), MOST_TASKS, dataset.sparkSession.sparkContext.defaultParallelism)
        grown = rows.withColumn("key", F.xxhash64("x", "y")).repartition(tasks).mapInArrow(fit, "trees string", barrier=True).collect()
        trees = json.loads(grown[0]["trees"])
        for tree in trees:
            tree["value"] = [v * spread for v in tree["value"]]
        return self._copyValues(BoostedTrees()._set(trees=json.dumps(trees), start=start * spread + shift))


class BoostedTrees(Model, _Settings, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees, complete to their depth; a node that isn't split sends every row to the left.

    Adds ``prediction``, and for the logistic loss ``probability`` (of 0 and of 1).
    """

    trees = Param(Params._dummy(), "trees", "features, limits and leaf values of each tree, as JSON", TypeConverters.toString)
    start = Param(Params._dummy(), "start", "prediction before the first tree", TypeConverters.toFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, start = json.loads(self.getOrDefault("trees")), self.getOrDefault("start")
        feature, limit, value = (np.array([t[k] for t in trees]) for k in ("feature", "limit", "value"))
        depth = self.getOrDefault("maxDepth")

        def margins(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                x = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, 1))
                rows, out = np.arange(len(x)), np.full(len(x), start)
                for f, upto, leaf in zip(feature, limit, value):
                    node = np.zeros(len(x), np.int64)
                    for level in range(depth):
                        at = node + (1 << level) - 1
                        node = 2 * node + (x[rows, f[at]] > upto[at])
                    out += leaf[node]
                yield pd.Series(out)

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        margin = F.pandas_udf(margins, "double")(vector_to_array(self.getFeaturesCol()))
        if self.getOrDefault("loss") == "squared":
            return dataset.withColumn("prediction", margin)
        p = 1 / (1 + F.exp(-F.col("_margin")))
        return dataset.withColumn("_margin", margin).withColumn("probability", array_to_vector(F.array(1 - p, p))).withColumn(
            "prediction", (F.col("_margin") > 0).cast("double")).drop("_margin")

    def nodes(self) -> pd.DataFrame:
        """One row per node: treeID, id, prediction (of leaves), leftChild and rightChild (-1 in leaves),
        featureIndex and threshold."""
        depth, rows = self.getOrDefault("maxDepth"), []
        for number, tree in enumerate(json.loads(self.getOrDefault("trees"))):
            inner = len(tree["feature"])
            waiting = [0]
            while waiting:
                node = end = waiting.pop()
                while end < inner and tree["limit"][end] == float("inf"):
                    end = 2 * end + 1
                if end >= inner:
                    rows.append((number, node, tree["value"][end - (1 << depth) + 1], -1, -1, -1, 0.0))
                    continue
                rows.append((number, node, 0.0, 2 * end + 1, 2 * end + 2, tree["feature"][end], tree["limit"][end]))
                waiting += [2 * end + 1, 2 * end + 2]
        return pd.DataFrame(rows, columns=["treeID", "id", "prediction", "leftChild", "rightChild", "featureIndex", "threshold"])
