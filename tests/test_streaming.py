"""Streaming jobs over a landing folder that receives files in several rounds, compared with
the batch jobs over all rows. Rows are made up for the test, with copies, late arrivals and
bad rows."""

import datetime as dt
import tempfile
from churnwise.operators import dedupe, features as feat
from churnwise.sources.tables import declared_schema
from churnwise.streaming import jobs

AS_OF = dt.datetime(2026, 9, 30, 23, 59, 59)


def _ts(day, hour=12):
    return dt.datetime(2026, 9, day, hour)


SUBSCRIBERS = [(1, dt.date(2025, 1, 1), "pro", "west", 600, _ts(1)),
               (2, dt.date(2026, 6, 1), "free", "east", 100, _ts(1)),
               (2, dt.date(2026, 6, 1), "basic", "east", 100, _ts(2)),
               (3, dt.date(2024, 3, 1), None, "central", 900, _ts(1))]
# (event_id, customer_id, event_ts, event_type, ingested_at), in arrival order per file
EVENT_FILES = [
    [(1, 1, _ts(28), "login", _ts(28)), (2, 1, _ts(20), " Support", _ts(28)),
     (3, None, _ts(21), "login", _ts(28))],
    [(1, 1, _ts(28), "login", _ts(29)),            # redelivered copy
     (4, 2, _ts(29), "feature_use", _ts(29)), (5, 9, _ts(29), "login", _ts(29))],
    [(6, 2, dt.datetime(2026, 10, 2), "login", _ts(30)),   # after the as-of instant
     (7, 1, _ts(5), "SEARCH ", _ts(30)),             # arrives late
     (8, 3, _ts(30), "logout", _ts(30)), (4, 2, _ts(29), "feature_use", _ts(30))],
    [(9, 3, _ts(10), "login", _ts(30, 20)), (2, 1, _ts(20), " Support", _ts(30, 21))],
]
PAYMENT_FILES = [
    [(101, 1, _ts(25), "10.50", _ts(25)), (102, 2, _ts(26), "-3.00", _ts(26))],
    [(101, 1, _ts(25), "10.50", _ts(27)), (103, 3, _ts(2), None, _ts(27))],
]


def _write(spark, rows, schema, path, mode="append"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(path)


def _payment_rows(rows):
    from decimal import Decimal
    return [(a, b, c, Decimal(d) if d is not None else None, e) for a, b, c, d, e in rows]


def _folder(spark, n_event_files, n_payment_files, root=None):
    root = root or tempfile.mkdtemp(prefix="run-")
    _write(spark, SUBSCRIBERS, declared_schema("subscribers"), f"{root}/subscribers.parquet", "overwrite")
    for rows in EVENT_FILES[:n_event_files]:
        _write(spark, rows, declared_schema("usage_events"), f"{root}/usage_events.parquet")
    for rows in PAYMENT_FILES[:n_payment_files]:
        _write(spark, _payment_rows(rows), declared_schema("payments"), f"{root}/payments.parquet")
    return root


def test_new_and_changed_subscribers_reach_the_mart_without_events(spark):
    root = _folder(spark, 2, 1)
    jobs.streaming_feature_refresh(spark, root, AS_OF)
    _write(spark, [(77, dt.date(2026, 9, 1), "pro", "west", 1, _ts(3)), (3, dt.date(2026, 9, 20), None, "central", 900, _ts(9))],
           declared_schema("subscribers"), f"{root}/subscribers.parquet")
    mart = {r.customer_id: r.tenure_days for r in jobs.streaming_feature_refresh(spark, root, AS_OF).collect()}
    assert sorted(mart) == [1, 2, 3, 77] and mart[77] == 29 and mart[3] == 10


def test_feature_refresh_survives_restarts_and_matches_batch(spark):
    root = _folder(spark, 1, 1)
    jobs.streaming_feature_refresh(spark, root, AS_OF, max_files_per_trigger=1)
    for ev, pay in [(EVENT_FILES[1], PAYMENT_FILES[1]), (EVENT_FILES[2], None), (EVENT_FILES[3], None)]:
        _write(spark, ev, declared_schema("usage_events"), f"{root}/usage_events.parquet")
        if pay:
            _write(spark, _payment_rows(pay), declared_schema("payments"), f"{root}/payments.parquet")
        streamed = jobs.streaming_feature_refresh(spark, root, AS_OF, max_files_per_trigger=1)
    subs = dedupe.current_subscribers(spark.read.parquet(f"{root}/subscribers.parquet"))
    ev = dedupe.dedupe_events(spark.read.parquet(f"{root}/usage_events.parquet"))
    pay = dedupe.dedupe_payments(spark.read.parquet(f"{root}/payments.parquet"))
    batch = feat.rfm_features(subs, ev, pay, AS_OF).select(*streamed.columns)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    by_id = {r.customer_id: r for r in streamed.collect()}
    assert by_id[1].frequency_30d == 3 and by_id[1].support_events_90d == 1
    assert by_id[1].monetary_30d == 10.5 and by_id[2].monetary_30d == -3.0
