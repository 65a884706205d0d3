"""Jobs that look back in time, against cases worked out by hand."""

import datetime as dt
import re

import pytest

from churnwise.models import uplift
from churnwise.operators import features

D, T = dt.date, dt.datetime


def test_revenue_goes_to_the_plan_held_at_the_payment(spark):
    versions = spark.createDataFrame([(1, "Free ", T(2026, 7, 1)), (1, "Free ", T(2026, 7, 1)), (1, "pro", T(2026, 8, 10)), (2, None, T(2026, 9, 1))],
                                     "customer_id bigint, plan string, updated_at timestamp_ntz")
    paid = [(1, T(2026, 6, 1), "1.10"), (1, T(2026, 8, 9), "2.20"), (1, T(2026, 8, 10), "3.30"), (1, T(2026, 8, 20), "-0.30"), (2, T(2026, 8, 1), None),
            (3, T(2026, 8, 1), "9"), (1, None, "9"), (1, T(2026, 10, 1), "9"), (None, T(2026, 8, 1), "9")]
    payments = spark.createDataFrame(paid, "customer_id bigint, transaction_ts timestamp_ntz, amount string").selectExpr(
        "customer_id", "transaction_ts", "cast(amount as decimal(12,2)) as amount")
    got = features.revenue_by_plan(versions, payments, T(2026, 9, 30, 23, 59, 59))
    assert {tuple(r) for r in got.collect()} == {
        (D(2026, 6, 1), "free", 1, 1, 1.1), (D(2026, 8, 1), "free", 1, 1, 2.2), (D(2026, 8, 1), "pro", 2, 1, 3.0), (D(2026, 8, 1), None, 1, 1, 0.0)}
    assert features.revenue_by_plan(versions, payments.limit(0), T(2026, 9, 30)).collect() == []
