"""Random forests: independence of partitions and branches, saving, attributions, and rows without a pattern."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from churnwise.models import forest
from churnwise.models.forest import RandomForest


def _rows(spark, x, y):
    rows = spark.createDataFrame([([float(v) for v in a], float(b), 3.0 if b > 0.5 else 1.0) for a, b in zip(x, y)], "x array<double>, label double, w double")
    return rows.select(array_to_vector("x").alias("features"), "label", "w")


def _made_up(n=800):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(n, 5)), 1)
    x[:, 3] = 7.0  # a feature that never differs
    return x, np.where(x[:, 0] > 0.5, 3.0, 0.0) * (x[:, 1] > 0) + x[:, 2]


@pytest.mark.parametrize("kind", ["regressor", "classifier"])
def test_trees_do_not_depend_on_partitions_or_branches_and_survive_saving(spark, tmp_path, monkeypatch, kind):
    x, y = _made_up()
    settings = {"kind": kind, "numTrees": 12, "maxDepth": 6, "minInstancesPerNode": 3, "seed": 4}
    if kind == "classifier":
        y, settings = (y > 1).astype(float), settings | {"featureSubsetStrategy": "sqrt", "weightCol": "w"}
    rows = _rows(spark, x, y)
    model = RandomForest(**settings).fit(rows)
    monkeypatch.setattr(forest, "ROWS_PER_BRANCH", 150)  # the first splits are now found by all tasks together
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 300)
    assert RandomForest(**settings).fit(rows.orderBy("label")).nodes().equals(model.nodes())
    PipelineModel(stages=[model]).write().save(str(tmp_path / "model"))
    scored = PipelineModel.load(str(tmp_path / "model")).transform(rows)
    assert scored.collect() == model.transform(rows).collect()
    if kind == "classifier":
        p = scored.select(vector_to_array("probability")[1].alias("p"), "label").toPandas()
        assert p["p"].between(0, 1).all() and ((p["p"] > 0.5) == (p["label"] == 1)).mean() > 0.93
    else:
        assert scored.select(F.corr("prediction", "label")).first()[0] > 0.95


def test_a_stump_splits_where_the_label_jumps(spark):
    x = np.arange(20.0)[:, None].repeat(30, axis=0)
    nodes = RandomForest(numTrees=5, maxDepth=1).fit(_rows(spark, x, np.where(x[:, 0] > 12, 5.0, 1.0))).nodes()
    inner = nodes[nodes["leftChild"] >= 0]
    assert len(inner) == 5 and set(inner["threshold"]) == {12.0}
    assert np.allclose(sorted(nodes.loc[nodes["leftChild"] < 0, "prediction"]), [1.0] * 5 + [5.0] * 5, atol=1e-5)


def test_equal_rows_are_drawn_one_by_one(spark):
    """If copies were drawn together, trees would differ much more than the labels' noise allows."""
    y = np.tile([0.0, 1.0], 2000)
    leaves = RandomForest(numTrees=20, maxDepth=1).fit(_rows(spark, np.ones((4000, 1)), y)).nodes()["prediction"]
    assert len(leaves) == 20 and leaves.between(0.45, 0.55).all() and leaves.nunique() > 1


def test_constant_labels_and_empty_tables(spark):
    rows = _rows(spark, np.ones((5, 2)), np.ones(5))
    assert {r.prediction for r in RandomForest(numTrees=2).fit(rows).transform(rows).collect()} == {1.0}
    with pytest.raises(ValueError, match="no rows"):
        RandomForest().fit(rows.limit(0))


def test_rows_without_weights_weigh_one(spark):
    x, y = _made_up(300)
    rows = _rows(spark, x, y).withColumn("w", F.lit(1.0))
    settings = {"numTrees": 4, "maxDepth": 5, "seed": 2}
    assert RandomForest(**settings).fit(rows).nodes().equals(RandomForest(weightCol="w", **settings).fit(rows).nodes())
