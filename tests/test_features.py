"""As-of window boundaries on a hand-built case: every event sits on the first or last instant
of a window. Rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from churnwise.operators import features as feat

AS_OF = dt.datetime(2024, 1, 30, 23, 59, 59)
EVENTS = [  # (event_id, customer_id, event_ts, event_type)
    (1, 1, dt.datetime(2024, 1, 28, 23, 0, 0), "login"),        # latest event
    (2, 1, dt.datetime(2024, 1, 23, 0, 0, 0), "feature_use"),   # first instant of "7d"
    (3, 1, dt.datetime(2024, 1, 22, 23, 59, 59), "support"),    # last second of "previous 7d"
    (4, 1, dt.datetime(2023, 12, 31, 0, 0, 0), "login"),        # first instant of "30d"
    (5, 1, dt.datetime(2023, 11, 1, 0, 0, 0), "support"),       # first instant of "90d"
    (6, 1, dt.datetime(2023, 10, 31, 23, 59, 59), "search"),    # outside the lookback
]
PAYMENTS = [(10, 1, dt.datetime(2024, 1, 10), Decimal("10.00")),
            (11, 1, dt.datetime(2023, 12, 31), Decimal("20.00")),
            (12, 1, dt.datetime(2023, 11, 1), Decimal("30.00")),
            (13, 1, dt.datetime(2023, 10, 31), Decimal("40.00"))]


@pytest.fixture(scope="module")
def mart(spark):
    ev = spark.createDataFrame(EVENTS, "event_id bigint, customer_id bigint, "
                                       "event_ts timestamp_ntz, event_type string")
    pay = spark.createDataFrame(PAYMENTS, "transaction_id bigint, customer_id bigint, "
                                          "transaction_ts timestamp_ntz, amount decimal(12,2)")
    subs = spark.createDataFrame([(c, dt.date(2023, 1, 15), "pro", "west") for c in (1, 2, 3)],
                                 "customer_id bigint, signup_date date, plan string, region string")
    return {r.customer_id: r for r in feat.rfm_features(subs, ev, pay, AS_OF).collect()}


def test_window_boundaries_of_the_active_customer(mart):
    r = mart[1]
    assert (r.recency_days, r.frequency_30d, r.events_7d, r.events_prev_7d) == (2, 4, 2, 1)
    assert r.usage_trend == 1.0 and (r.event_type_breadth, r.support_events_90d) == (3, 2)
    assert (r.monetary_30d, r.monetary_90d, r.transactions_90d, r.avg_order_value_90d) == (30.0, 60.0, 3, 20.0)
    assert r.engagement_score == pytest.approx(0.435833, abs=1e-6)
    assert r.tenure_days == 380


def test_inactive_customer_gets_defaults(mart):
    r = mart[2]
    assert (r.recency_days, r.frequency_30d, r.monetary_30d, r.engagement_score) == (90, 0, 0.0, 0.0)
    assert r.tenure_days == 380


def test_reporting_features_differ_from_the_mart_as_defined(spark):
    ev = spark.createDataFrame(EVENTS, "event_id bigint, customer_id bigint, "
                                       "event_ts timestamp_ntz, event_type string")
    pay = spark.createDataFrame(PAYMENTS, "transaction_id bigint, customer_id bigint, "
                                          "transaction_ts timestamp_ntz, amount decimal(12,2)")
    subs = spark.createDataFrame([(c, "pro", "west", 400) for c in (1, 2, 3)],
                                 "customer_id bigint, plan string, region string, tenure_days int")
    out = {r.customer_id: r for r in feat.sql_customer_features(
        subs, ev, pay, AS_OF.date(), dt.datetime(2024, 1, 1)).collect()}
    r = out[1]
    assert (r.recency_days, r.frequency_30d, r.monetary_30d) == (1, 3, Decimal("10.00"))
    assert r.engagement_score == pytest.approx(1 / 6) and r.tenure_days == 400
    r = out[2]
    assert (r.recency_days, r.frequency_30d, r.monetary_30d, r.engagement_score) == (30, 0, Decimal("0.00"), 0.0)


def test_exact_day_windows(spark):
    ev = spark.createDataFrame(EVENTS, "event_id bigint, customer_id bigint, "
                                       "event_ts timestamp_ntz, event_type string")
    pay = spark.createDataFrame(PAYMENTS, "transaction_id bigint, customer_id bigint, "
                                          "transaction_ts timestamp_ntz, amount decimal(12,2)")
    subs = spark.createDataFrame([(1, dt.date(2023, 1, 15), "pro", "west")],
                                 "customer_id bigint, signup_date date, plan string, region string")
    r = feat.rfm_features(subs, ev, pay, AS_OF, exact_days=True).collect()[0]
    assert (r.frequency_30d, r.events_7d, r.events_prev_7d) == (3, 1, 2)
    assert (r.event_type_breadth, r.support_events_90d, r.recency_days) == (3, 1, 2)
    assert (r.monetary_30d, r.monetary_90d, r.transactions_90d, r.avg_order_value_90d) == (10.0, 30.0, 2, 15.0)
