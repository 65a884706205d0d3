"""Parameters shared by the jobs: the reporting instant and the monitored features."""

from __future__ import annotations

import datetime as dt

# Reporting instant of the snapshot: the last second of the as-of day.
AS_OF = dt.datetime(2026, 9, 30, 23, 59, 59)
AS_OF_DAY = AS_OF.date()
# Start of the reporting database's 30-day window.
SQL_WINDOW_START = dt.datetime(2026, 9, 1)
# Month-end snapshots kept by the backfill job.
BACKFILL_DAYS = [dt.date(2026, 7, 31), dt.date(2026, 8, 31), dt.date(2026, 9, 30)]
# Features watched for drift.
MONITORED_FEATURES = ["recency_days", "frequency_30d", "monetary_30d", "engagement_score",
                      "usage_trend"]
# Experiments asked for by the lookup job; the last one does not exist.
LOOKUP_EXPERIMENTS = ["retention_nudge_v1", "winback_offer_v2", "pricing_page_v3", "no_such_test"]
