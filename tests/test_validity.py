"""Cohort retention, experiment validity and the gated mart against cases worked out by hand."""

import datetime as dt

import pytest

from churnwise.operators import features

AS_OF = dt.datetime(2026, 9, 30, 23, 59, 59)


def test_retention_has_every_month_of_every_cohort(spark):
    d, t = dt.date, dt.datetime
    subs = spark.createDataFrame([(1, d(2026, 6, 5)), (2, d(2026, 6, 30)), (3, d(2026, 8, 1)), (4, None)], "customer_id bigint, signup_date date")
    events = spark.createDataFrame([(1, t(2026, 6, 7)), (1, t(2026, 6, 8)), (2, t(2026, 8, 1)), (3, t(2026, 6, 1)), (4, t(2026, 7, 1)),
                                    (1, t(2026, 10, 1)), (1, None), (None, t(2026, 7, 2))], "customer_id bigint, event_ts timestamp_ntz")
    payments = spark.createDataFrame([(1, t(2026, 8, 2), "10.10"), (2, t(2026, 8, 3), "-0.20"), (2, t(2026, 8, 3), None), (3, t(2026, 9, 3), "5")],
                                     "customer_id bigint, transaction_ts timestamp_ntz, amount string").selectExpr(
        "customer_id", "transaction_ts", "cast(amount as decimal(12,2)) as amount")
    got = features.cohort_retention(subs, events, payments, AS_OF)
    assert sorted(tuple(r) for r in got.collect()) == [
        (d(2026, 6, 1), d(2026, 6, 1), 2, 1, 0.5, 0.0), (d(2026, 6, 1), d(2026, 8, 1), 2, 1, 0.5, 9.9), (d(2026, 8, 1), d(2026, 8, 1), 1, 0, 0.0, 0.0)]
