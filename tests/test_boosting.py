"""Boosted trees: a first tree against an exhaustive search, independence of partitions, saving and attributions."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from churnwise.models import boosting
from churnwise.models.boosting import GradientBoosting


def _rows(spark, x, y):
    rows = spark.createDataFrame([([float(v) for v in a], float(b)) for a, b in zip(x, y)], "x array<double>, label double")
    return rows.select(array_to_vector("x").alias("features"), "label")


def _made_up(n=600):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(n, 4)), 1)
    x[:, 3] = 7.0  # a feature that never differs
    return x, np.where(x[:, 0] > 0.5, 3.0, 0.0) * (x[:, 1] > 0) + x[:, 2] + rng.normal(scale=0.1, size=n)


def test_first_split_is_that_of_an_exhaustive_search(spark):
    x, y = _made_up()
    model = GradientBoosting(maxIter=1, maxDepth=1, stepSize=1.0).fit(_rows(spark, x, y))
    g = y - y.mean()
    best = max((g[left].sum() ** 2 / (left.sum() + 1) + g[~left].sum() ** 2 / ((~left).sum() + 1), j, limit)
               for j in range(4) for limit in np.unique(x[:, j])[:-1] for left in [x[:, j] <= limit])
    root = model.nodes().iloc[0]
    assert (root.featureIndex, root.threshold) == best[1:]
    left = x[:, best[1]] <= best[2]
    want = y.mean() + np.where(left, g[left].sum() / (left.sum() + 1), g[~left].sum() / ((~left).sum() + 1))
    got = model.transform(_rows(spark, x, y)).select("prediction").toPandas()["prediction"]
    assert np.allclose(sorted(got), sorted(want), atol=1e-6)


@pytest.mark.parametrize("loss", ["squared", "logistic"])
def test_trees_do_not_depend_on_partitions_and_survive_saving(spark, tmp_path, monkeypatch, loss):
    x, y = _made_up()
    if loss == "logistic":
        y = (y > 1).astype(float)
    rows = _rows(spark, x, y)
    settings = {"loss": loss, "rowShare": 0.85, "featureShare": 0.85, "seed": 4}
    one = GradientBoosting(maxIter=40, maxDepth=3, **settings).fit(rows)
    few = GradientBoosting(maxIter=3, maxDepth=2, **settings)
    alone = few.fit(rows).getOrDefault("trees")
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 200)
    assert few.fit(rows.orderBy("label")).getOrDefault("trees") == alone
    PipelineModel(stages=[one]).write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    assert again.transform(rows).collect() == one.transform(rows).collect()
    scored = again.transform(rows)
    if loss == "logistic":
        p = scored.select(vector_to_array("probability")[1].alias("p"), "label").toPandas()
        assert p["p"].between(0, 1).all() and ((p["p"] > 0.5) == (p["label"] == 1)).mean() > 0.95
    else:
        assert scored.select(F.corr("prediction", "label")).first()[0] > 0.95


def test_constant_labels_and_empty_tables(spark):
    x = np.ones((5, 2))
    rows = _rows(spark, x, np.ones(5))
    assert {r.prediction for r in GradientBoosting(maxIter=2).fit(rows).transform(rows).collect()} == {1.0}
    with pytest.raises(ValueError, match="no rows"):
        GradientBoosting().fit(rows.limit(0))


@pytest.mark.parametrize("loss", ["logistic", "squared"])
def test_each_level_counts_few_rows_and_splits_like_a_full_count(monkeypatch, loss):
    rng = np.random.default_rng(5)
    codes = np.vstack([rng.integers(0, 9, (2, 3000)), rng.integers(0, 2, (10, 3000))]).astype(np.uint8)
    y, keys = (codes[0] + 3 * codes[4] + 3 * codes[11] > 7).astype(float), np.arange(3000, dtype=np.uint64)
    settings = {"maxIter": 1, "maxDepth": 4, "stepSize": 1.0, "rowShare": 1.0, "featureShare": 1.0, "seed": 1, "loss": loss}
    read, count = [], boosting._counted
    monkeypatch.setattr(boosting, "_total", lambda values: values)
    monkeypatch.setattr(boosting, "_counted", lambda codes, *rest: read.append(len(codes)) or count(codes, *rest))
    tree, = boosting._grow(codes, keys, y, [np.arange(8.0)] * 2 + [np.zeros(1)] * 10, 0.0, 2.0 ** 30, settings)
    assert sum(read) <= 4 * 3000 * (1 + 3 / 2) * 1.1  # two features and two groups, not twelve features on four levels
    node = np.zeros(3000, np.int64)
    for level in range(4):
        at = node + (1 << level) - 1
        node = 2 * node + (codes[np.array(tree["feature"])[at], np.arange(3000)] > np.array(tree["limit"])[at])
    slope, curve = (0.5 - y, 0.25) if loss == "logistic" else (-y, 1.0)
    expected = [-slope[node == k].sum() / ((node == k).sum() * curve + boosting.SMOOTHING) for k in range(16)]
    assert np.allclose(tree["value"], expected, atol=1e-5)
