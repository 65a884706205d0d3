"""Hourly health of the scoring service and the experiments' report files.

All requests and assignments here are made up for the tests.
"""

import datetime as dt
import tempfile

import duckdb
from churnwise.sources.tables import declared_schema
from churnwise.streaming import health

GOOD = ('{"recency_days": 3, "frequency_30d": 2, "monetary_30d": 1.5, "engagement_score": 0.5, "usage_trend": 0, '
        '"tenure_days": 9, "plan": "pro", "region": "west"}')


def _at(day, hour, minute=0):
    return dt.datetime(2026, 9, day, hour, minute)


# Request 2 comes again with good content, request 5 is four weeks old, and hour 10 has a tie of reasons.
DELIVERIES = [[(1, _at(28, 10), 7, GOOD), (1, _at(28, 10), 7, GOOD), (2, _at(28, 10, 59), None, "{")],
              [(2, _at(28, 12), 8, GOOD), (3, _at(28, 11), 8, GOOD)],
              [(4, _at(28, 10, 30), 9, None), (5, _at(1, 0), 9, None), (6, _at(1, 0, 1), 9, GOOD)],
              [(1, _at(28, 10), 7, None), (7, _at(28, 11, 1), None, GOOD)]]
EXPECTED = [(_at(1, 0), 2, 1, 0.5, "null_payload"), (_at(28, 10), 3, 2, 2 / 3, "malformed_json"), (_at(28, 11), 2, 0, 0.0, None)]


def _deliver(spark, root, number, rows, files):
    frame = spark.createDataFrame(rows, declared_schema("scoring_requests"))
    frame.repartition(files).write.mode("append").parquet(f"{root}/drop_{number}.parquet")


def test_hours_are_the_same_however_deliveries_are_divided_and_resumed(spark):
    for files, per_batch in [(1, None), (3, 1)]:
        root, names = tempfile.mkdtemp(prefix="run-"), []
        for number, rows in enumerate(DELIVERIES):
            _deliver(spark, root, number, rows, files)
            names.append(f"drop_{number}")
            if per_batch:  # stop and resume after each delivery
                health.scoring_service_health(spark, root, names, per_batch)
        found = health.scoring_service_health(spark, root, names, per_batch)
        assert sorted(tuple(r) for r in found.collect()) == EXPECTED
        again = health.scoring_service_health(spark, root, names, per_batch)
        assert sorted(tuple(r) for r in again.collect()) == EXPECTED


def test_a_repeated_batch_counts_once(spark, monkeypatch):
    """The write of the second batch fails after it stored its counts; the batch is then repeated."""
    root = tempfile.mkdtemp(prefix="run-")
    names = [f"drop_{number}" for number in range(len(DELIVERIES))]
    for number, rows in enumerate(DELIVERIES):
        _deliver(spark, root, number, rows, 1)
    start = health.jobs.start_once_each

    def fail_once(requests, write, folder, **trigger):
        def failing(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")
        return start(requests, failing, folder, **trigger)

    monkeypatch.setattr(health.jobs, "start_once_each", fail_once)
    try:
        health.scoring_service_health(spark, root, names)
        raise AssertionError("the batch did not fail")
    except Exception as error:
        assert "stopped" in str(error)
    monkeypatch.setattr(health.jobs, "start_once_each", start)
    assert sorted(tuple(r) for r in health.scoring_service_health(spark, root, names).collect()) == EXPECTED
