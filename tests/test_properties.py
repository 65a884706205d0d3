"""Properties over generated inputs: exact metrics and order- and partition-free results."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnwise.operators import dedupe, features as feat
from churnwise.operators.metrics import binary_metrics

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 8)), min_size=2, max_size=60),
       st.integers(1, 5))
def test_ranking_metrics_equal_brute_force(spark, rows, parts):
    data = [(y, s / 8) for y, s in rows]
    df = spark.createDataFrame(data, "y int, s double").repartition(parts)
    r = binary_metrics(df, "y", "s").collect()[0]
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    if not pos or not neg:
        assert r.roc_auc is None and r.pr_auc is None
        return
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap, tp, seen = 0.0, 0, 0
    for v in sorted({s for _, s in data}, reverse=True):
        hits = sum(1 for y, s in data if s == v and y == 1)
        tp += hits
        seen += sum(1 for _, s in data if s == v)
        ap += hits / len(pos) * tp / seen
    assert abs(r.roc_auc - auc) < 1e-12 and abs(r.pr_auc - ap) < 1e-12


AS_OF = dt.datetime(2026, 9, 30, 23, 59, 59)
TYPES = ["login", " Search", "feature_use", "SUPPORT", None, "other"]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 120), st.integers(0, 5),
                          st.integers(0, 3), st.integers(0, 2)), min_size=1, max_size=40),
       st.integers(1, 4))
def test_features_ignore_row_order_and_partitioning(spark, events, parts):
    # per event: customer, days before the as-of day, type index, arrival delay in days, and
    # how many redelivered copies (same content, later arrival) follow
    noon = dt.datetime(2026, 9, 30, 12)
    rows = []
    for eid, (cust, back, t, late, copies) in enumerate(events):
        ts = noon - dt.timedelta(days=back)
        for k in range(copies + 1):
            rows.append((eid, cust, ts, TYPES[t], ts + dt.timedelta(days=late, hours=k)))
    schema = ("event_id bigint, customer_id bigint, event_ts timestamp_ntz, event_type string, "
              "ingested_at timestamp_ntz")
    a = spark.createDataFrame(rows, schema)
    b = spark.createDataFrame(list(reversed(rows)), schema).repartition(parts)
    fa = feat.event_activity_features(dedupe.dedupe_events(a), AS_OF.date())
    fb = feat.event_activity_features(dedupe.dedupe_events(b), AS_OF.date())
    assert sorted(fa.collect()) == sorted(fb.collect())


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(0, 1)), min_size=1, max_size=80))
def test_stratified_split_is_complete_and_keeps_customers_whole(spark, rows):
    from churnwise.models.encoding import stratified_split
    # a customer keeps one label here, as repeated rows of one customer do
    labels = {}
    data = [(c, labels.setdefault(c, y)) for c, y in rows]
    out = stratified_split(spark.createDataFrame(data, "customer_id bigint, churn_30d int")).collect()
    assert len(out) == len(data)
    sides = {}
    for r in out:
        sides.setdefault(r.customer_id, set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())
    for label in (0, 1):
        n = sum(1 for _, y in data if y == label)
        test = sum(1 for r in out if r.churn_30d == label and r.split == "test")
        assert (n == 0 and test == 0) or test >= -(-n // 4)
