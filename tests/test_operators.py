"""Operators on small hand-built inputs with known answers, including odd rows."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.functions.columns import clean_label, unit_hash
from churnwise.operators.dedupe import keep_one_per_key
from churnwise.operators.metrics import binary_metrics, regression_metrics


def test_unit_hash_known_value(spark):
    v = spark.range(1).select(unit_hash("arm:lift_v1", F.lit(0))).collect()[0][0]
    assert v == pytest.approx(0.38798393798060715, abs=1e-15)


def test_clean_label_strips_tabs_and_no_break_space(spark):
    df = spark.createDataFrame([("\tWEST",), ("Pro ",), (None,), ("  east  ",)], "s string")
    assert [r[0] for r in df.select(clean_label("s")).collect()] == ["west", "pro", None, "east"]


def _arms(spark, rows):
    return spark.createDataFrame(rows, "experiment_id string, variant string, converted int, "
                                       "segment_hint string")


def test_binary_metrics_hand_case_and_brute_force(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, s double")
    r = binary_metrics(df, "y", "s").collect()[0]
    assert r.roc_auc == pytest.approx(0.75) and r.pr_auc == pytest.approx(0.833333, abs=1e-6)
    assert (r.precision, r.recall) == (1.0, 0.5) and r.f1 == pytest.approx(0.666667, abs=1e-6)
    assert r.brier == pytest.approx(0.158125)
    rng = np.random.default_rng(7)
    rows = [(int(y), float(s)) for y, s in zip(rng.integers(0, 2, 400), rng.integers(0, 20, 400) / 20)]
    r = binary_metrics(spark.createDataFrame(rows, "y int, s double"), "y", "s").collect()[0]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert r.roc_auc == pytest.approx(auc, abs=1e-12)


def test_regression_metrics_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").collect()[0]
    assert r.mae == 1.0 and r.rmse == 1.0 and r.r2 is None


def test_keep_one_per_key_ignores_partitioning(spark):
    rows = [(k, t, f"v{k}{t}") for k in range(50) for t in range(3)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    a = sorted(keep_one_per_key(df.repartition(7), ["k"], "t").collect())
    b = sorted(keep_one_per_key(df.coalesce(1), ["k"], "t").collect())
    assert a == b and all(r.t == 0 for r in a)


# Payloads made up for the test, including broken ones.
PAYLOADS = [
    (1, '{"recency_days":3,"frequency_30d":"4","monetary_30d":1.5,"engagement_score":0.2,'
        '"usage_trend":-0.1,"tenure_days":100,"plan":" Pro","region":"EAST","note":"x"}', None),
    (2, None, "null_payload"),
    (3, '{"recency_days":3,', "malformed_json"),
    (4, '[1, 2]', "malformed_json"),
    (5, '{"frequency_30d":4}', "missing_recency_days"),
    (6, '{"recency_days":"12 days","frequency_30d":4}', "invalid_recency_days"),
    (7, '{"recency_days":1,"frequency_30d":1,"monetary_30d":1,"engagement_score":1,'
        '"usage_trend":1,"tenure_days":1,"plan":5,"region":"x"}', "invalid_plan"),
    (8, '{"recency_days":1,"frequency_30d":1,"monetary_30d":"1e999","engagement_score":1,'
        '"usage_trend":1,"tenure_days":1,"plan":"a","region":"x"}', "invalid_monetary_30d"),
    (9, '{"recency_days":null,"frequency_30d":1}', "missing_recency_days"),
]


def test_schema_mismatch_is_refused_not_cast(spark, tmp_path):
    from churnwise.sources.tables import SchemaMismatchError, read_table
    # made-up export where customer_id arrives as text
    spark.createDataFrame([("1", None, "pro", "west", 10, None)],
                          "customer_id string, signup_date date, plan string, region string, "
                          "tenure_days int, updated_at timestamp_ntz") \
        .write.parquet(str(tmp_path / "subscribers.parquet"))
    with pytest.raises(SchemaMismatchError, match="customer_id"):
        read_table(spark, str(tmp_path), "subscribers")


def test_tables_register_for_sql(spark, data_root):
    from churnwise.sources.tables import read_tables
    tables = read_tables(spark, str(data_root / "sf0.001"), ["subscribers", "payments"], register=True)
    n = spark.sql("SELECT count(*) FROM subscribers").collect()[0][0]
    assert n == tables["subscribers"].count() and "payments" in tables
