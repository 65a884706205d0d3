"""Upserts give the same state whatever the order or batching of merges, and re-merging a batch
changes nothing. Rows are made up for the test."""

import datetime as dt

from churnwise.plans.io import upsert_subscribers
from churnwise.sources.tables import declared_schema


def _t(h):
    return dt.datetime(2026, 10, 1, h)


SCORES = [(1, 11, _t(1), 0.1, 5.0), (1, 12, _t(3), 0.2, 6.0), (1, 13, _t(3), 0.3, 7.0),
          (2, 21, _t(2), 0.4, 8.0), (3, 31, _t(1), 0.5, 9.0), (2, 22, _t(1), 0.6, 1.0)]
SCHEMA = ("customer_id bigint, request_id bigint, received_at timestamp_ntz, "
          "churn_probability double, predicted_value double")


def test_subscriber_upsert_keeps_the_latest_version(spark, tmp_path):
    rows = [(1, dt.date(2025, 1, 1), "free", "west", 10, _t(1)),
            (1, dt.date(2025, 1, 1), "pro", "west", 10, _t(5)),
            (2, None, None, "east", None, _t(2))]
    root = str(tmp_path / "state")
    schema = declared_schema("subscribers")
    upsert_subscribers(spark, spark.createDataFrame(rows[1:], schema), root)
    upsert_subscribers(spark, spark.createDataFrame(rows[:1], schema), root)   # older row later
    path = upsert_subscribers(spark, spark.createDataFrame(rows[1:], schema), root)  # again
    state = {r.customer_id: r for r in spark.read.parquet(path).collect()}
    assert len(state) == 2 and state[1].plan == "pro" and state[2].region == "east"
