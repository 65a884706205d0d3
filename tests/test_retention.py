"""Retention jobs: reasons for a high risk, and uplift learned from an experiment. All rows are made up for the tests."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from churnwise.models.boosting import GradientBoosting
from churnwise.plans import retention
from churnwise.session import job_dir
from churnwise.sources.tables import declared_schema

CHURN = {"linear": lambda: LogisticRegression(regParam=0.01),
         "forest": lambda: RandomForestClassifier(numTrees=7, maxDepth=4, seed=1),
         "boosted": lambda: GradientBoosting(loss="logistic", maxIter=6, maxDepth=3, stepSize=0.3, rowShare=1.0, featureShare=1.0, seed=1)}


@pytest.fixture(scope="module")
def customers(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(240):
        recency, engaged = int(rng.integers(0, 60)), float(rng.random())
        lost = int(rng.random() < 1 / (1 + np.exp(-(recency - 30) / 8 + 2 * engaged)))
        rows.append((i, recency, int(rng.integers(0, 9)), float(rng.gamma(2, 30)), engaged, float(rng.normal()), int(rng.integers(1, 900)),
                     ["pro", " Free", "basic"][i % 3], ["west", "east"][i % 2], lost, float(rng.gamma(2, 20)), 1))
    rows += rows[:40]  # repeated rows stay
    return spark.createDataFrame(rows, declared_schema("modeling_table")).coalesce(2).persist()


def test_reasons_keep_the_order_of_the_inputs_in_a_tie(spark):
    rows = spark.createDataFrame([([0.0, 2.0, 1.0, 2.0, -3.0, 1.0, 0.0, 0.0],), ([0.0] * 8,)], "c array<double>")
    assert [r[0] for r in rows.select(retention.main_reasons("c")).collect()] == [["frequency_30d", "engagement_score", "monetary_30d"], []]


@pytest.fixture(scope="module")
def experiment(spark):
    """4000 customers; the nudge helps only the engaged ones, by 40 points. Some are odd, see below."""
    root, rng = tempfile.mkdtemp(prefix="run-"), np.random.default_rng(7)
    day, subscribers, history, log = dt.date(2026, 8, 1), [], [], []
    for i in range(4000):
        engaged, treated = float(rng.random()), int(rng.integers(0, 2))
        signup = None if i == 0 else dt.date(2025, 1, 1) + dt.timedelta(days=int(rng.integers(0, 500)))
        subscribers += [(i, signup, "pro", "west", 5, dt.datetime(2026, 9, 1))] * (1 + (i == 5))
        score = None if i == 1 else engaged
        history += [(i, day, int(rng.integers(0, 30)), 3, float(rng.gamma(1, 50)), score, 0.1),
                    (i, day + dt.timedelta(days=40), 1, 3, float("inf") if i == 2 else 10.0, engaged, 0.1)]
        chance = 0.2 + 0.4 * treated * (engaged > 0.6)
        log.append(("retention_nudge_v1", i, [" Control", "treatment"][treated], int(rng.random() < chance), "new", dt.datetime(2026, 8, 20, 5)))
    subscribers.append((9000, dt.date(2026, 1, 1), "pro", "west", 5, dt.datetime(2026, 9, 1)))  # without any history
    for name, rows in (("subscribers", subscribers), ("ab_assignments", log)):
        spark.createDataFrame(rows, declared_schema(name)).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame(history, "customer_id long, snapshot_date date, recency_days int, frequency_30d long, monetary_30d double, "
                                   "engagement_score double, usage_trend double").write.parquet(f"{root}/feature_history.parquet")
    return root, {h[0]: h[5] for h in history}, log


def test_uplift_finds_whom_the_nudge_helps(spark, experiment):
    root, engaged, log = experiment
    found = {r.customer_id: r for r in retention.nudge_uplift(spark, root).collect()}
    assert sorted(found) == [*range(4000), 9000]
    assert {c for c, r in found.items() if r.uplift is None} == {0, 9000}
    known = [r for r in found.values() if r.uplift is not None]
    assert all(0 <= r.conversion_without <= 1 and 0 <= r.conversion_with <= 1 for r in known)
    assert all(r.uplift == pytest.approx(r.conversion_with - r.conversion_without) for r in known)
    rate = {arm: np.mean([r[3] for r in log if arm in r[2].lower()]) for arm in ("control", "treatment")}
    assert np.mean([r.uplift for r in known]) == pytest.approx(rate["treatment"] - rate["control"], abs=0.03)
    high, low = ([r.uplift for r in known if (engaged[r.customer_id] > 0.6) == side] for side in (True, False))
    assert np.mean(high) > np.mean(low) + 0.15
    report = spark.read.json(job_dir(spark, root, "reports", "nudge_uplift")).orderBy("uplift_group").collect()
    assert [r.uplift_group for r in report] == [1, 2, 3, 4, 5] and 800 < sum(r.control_n + r.treatment_n for r in report) < 1200
    assert report[-1].absolute_lift > 0.2 > report[0].absolute_lift


def test_uplift_with_one_arm_is_zero_and_equal_outcomes_are_learned(spark, experiment):
    rows = [(i, "treatment", i % 2, [1.0 * i, 2.0, 3.0, 0.5, 0.0, 9.0]) for i in range(50)]
    schema = "customer_id long, variant string, converted int, before array<double>"
    one = spark.createDataFrame(rows, schema)
    assert {round(r.uplift, 9) for r in retention.uplift.fit_uplift(one).score(one, "before").collect()} == {0.0}
    for outcome in (0, 1):
        equal = spark.createDataFrame([(i, ("control", "treatment")[i % 2], outcome, x) for i, _, _, x in rows], schema)
        scored = retention.uplift.fit_uplift(equal).score(equal, "before").collect()
        assert {(r.conversion_without, r.conversion_with) for r in scored} == {(float(outcome), float(outcome))}
    with pytest.raises(ValueError, match="no customer"):
        retention.uplift.fit_uplift(one.limit(0))
