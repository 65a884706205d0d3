"""Lasting predictions, the model registry, risk movement and the backtest, over small tables made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.models import registry, training
from churnwise.models.training import ModelNotFoundError
from churnwise.sources.tables import declared_schema


@pytest.fixture
def quick(monkeypatch):
    """One candidate a task, so that tests don't wait for forests."""
    monkeypatch.setattr(training, "CHURN_CANDIDATES", ["logistic"])
    monkeypatch.setattr(training, "VALUE_CANDIDATES", ["elastic_net"])


def _tables(spark, folder, late=False):
    """200 subscribers: the higher the id modulo 10, the more active and paying."""
    day, end = dt.timedelta(days=1), dt.datetime(2026, 9, 30, 12)
    subs = [(i, dt.date(2026, 1, 1) + i % 90 * day if i % 50 else None, ["free", " Pro"][i % 2], "west" if i % 49 else None, 100, end)
            for i in range(1, 201)]
    events, payments = [], []
    for i in range(1, 201):
        for k in range(i % 10 * 4):
            at = end - k * 3 * day
            events.append((1000 * i + k, i, at, "login", at))
            payments.append((1000 * i + k, i, at, float(i % 10), at))
    labels = [(i, 1, 1, 1.0, 0.5, 0.0, 100, "free", "west", int(i % 10 < 4), float(i % 10), 1) for i in range(1, 191)]
    if late:  # a payment of July that arrives in September, and one of September
        payments += [(-1, 7, dt.datetime(2026, 7, 9), 9999.0, dt.datetime(2026, 9, 9)), (-2, 7, dt.datetime(2026, 9, 9), 50.0, end)]
        events += [(-k, 8, dt.datetime(2026, 8, 20), "support", dt.datetime(2026, 9, 2)) for k in range(1, 40)]
    for name, rows in {"subscribers": subs, "usage_events": events, "payments": payments, "modeling_table": labels}.items():
        schema = declared_schema(name)
        loose = ", ".join(f"{f.name} {'double' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in schema)
        spark.createDataFrame(rows, loose).select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.mode(
            "overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_models_are_trained_once_for_the_same_inputs(spark, tmp_path):
    root, trained = str(tmp_path / "models"), []
    with pytest.raises(ModelNotFoundError):
        registry.current_models(spark, root)
    first = registry.models_for(spark, root, "a", trained.append)
    assert registry.models_for(spark, root, "a", trained.append) == first == registry.current_models(spark, root)
    with pytest.raises(ZeroDivisionError):
        registry.models_for(spark, root, "b", lambda folder: 1 / 0)
    assert registry.current_models(spark, root) == first  # a failed training changes nothing
    assert registry.models_for(spark, root, "b", trained.append) == trained[1] != first


def test_a_bad_run_record_loses_only_itself(spark, tmp_path):
    good = [{"run_name": name, "model_family": "m", "params": {"a": "1"}, "metrics": {"r2": 0.5, "mae": None}} for name in "ab"]
    bad = {"run_name": "bad", "model_family": "m", "params": {}, "metrics": {"r2": "no number"}}
    assert training.log_runs(spark, str(tmp_path / "runs"), [good[0], bad, good[1]]) == ["a", "b"]
    assert sorted(r.run_name for r in spark.read.parquet(str(tmp_path / "runs")).collect()) == ["a", "b"]
