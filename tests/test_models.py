"""Fitted models against exact optima of their stated objectives, and encoding rules."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T
from pyspark.sql import functions as F

from churnwise.models import encoding as enc
from churnwise.models import training as tr


VEC_SCHEMA = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType())])


def _data(seed=5, n=300, p=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    return rng, x


def test_logistic_matches_exact_l2_optimum(spark):
    rng, x = _data()
    y = (rng.random(len(x)) < 1 / (1 + np.exp(-(x @ [1.0, -2.0, 0.5, 0.0] + 0.3)))).astype(float)
    df = spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], VEC_SCHEMA)
    model = tr.churn_estimator("logistic", len(x)).fit(df)
    # Newton's method on 0.5 |w|^2 + sum log loss, intercept unpenalised
    X = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(X.shape[1])
    reg = np.eye(X.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - y) + reg @ w
        h = X.T @ (X * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(h, g)
    assert np.allclose(model.coefficients.toArray(), w[:-1], atol=1e-4)
    assert model.intercept == pytest.approx(w[-1], abs=1e-4)


def test_elastic_net_matches_exact_optimum(spark):
    rng, x = _data(seed=9)
    y = x @ [3.0, 0.0, -1.5, 0.2] + 2.0 + rng.normal(scale=0.5, size=len(x))
    df = spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], VEC_SCHEMA)
    model = tr.value_estimator("elastic_net", float(np.std(y))).fit(df)
    # coordinate descent on (1/2n) SSE + 0.015 |w|_1 + 0.5 * 0.035 |w|^2, intercept free
    n, p = x.shape
    w, b = np.zeros(p), y.mean()
    for _ in range(5000):
        for j in range(p):
            r = y - b - x @ w + x[:, j] * w[j]
            z = x[:, j] @ r / n
            w[j] = np.sign(z) * max(abs(z) - 0.015, 0) / (x[:, j] @ x[:, j] / n + 0.035)
        b = np.mean(y - x @ w)
    assert np.allclose(model.coefficients.toArray(), w, atol=1e-4)
    assert model.intercept == pytest.approx(b, abs=1e-4)


def test_encoding_standardizes_with_population_deviation_and_zeroes_unseen(spark):
    rows = [(i, float(v), 1.0, 1.0, 1.0, 1.0, 1.0, plan, "west") for i, (v, plan) in
            enumerate([(1, "a"), (2, "b"), (3, "a")])]
    cols = "customer_id bigint, " + ", ".join(f"{c} double" for c in enc.NUMERIC_INPUTS) + \
        ", plan string, region string"
    df = spark.createDataFrame(rows, cols)
    e = enc.fit_encoding(df)
    assert e.feature_names[-3:] == ["plan_a", "plan_b", "region_west"]
    new = spark.createDataFrame([(9, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0, "z", " WEST")], cols)
    out = e.pipeline_model().transform(df.unionByName(new))
    vals = {r.customer_id: r.x for r in out.select("customer_id", enc.encoded_array(out).alias("x")).collect()}
    assert vals[0][0] == pytest.approx(-1.224745, abs=1e-6) and vals[2][0] == pytest.approx(1.224745, abs=1e-6)
    assert vals[1][1] == 0.0  # constant column: deviation 0 counts as 1
    assert vals[9][6:] == [0.0, 0.0, 1.0]


def test_stratified_split_keeps_rate_and_customers_together(spark):
    rows = [(i % 400, int(i % 400 < 100)) for i in range(500)]  # ids 0..99 repeat
    df = spark.createDataFrame(rows, "customer_id bigint, churn_30d int")
    out = enc.stratified_split(df).collect()
    sides = {}
    for r in out:
        sides.setdefault(r.customer_id, set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values()) and len(out) == 500
    for label in (0, 1):
        n = sum(1 for r in out if r.churn_30d == label)
        test = sum(1 for r in out if r.churn_30d == label and r.split == "test")
        assert test >= -(-n // 4) and test <= -(-n // 4) + 1


def test_missing_model_is_a_clear_error(spark, tmp_path):
    with pytest.raises(tr.ModelNotFoundError, match="churn"):
        tr.load_model(spark, str(tmp_path / "nothing_here"), "churn")
