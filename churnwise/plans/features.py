"""Feature jobs: deduplicated inputs, as-of features, the labelled mart, cohorts, backfill."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import dedupe, features as feat
from churnwise.plans.common import AS_OF, BACKFILL_DAYS, SQL_WINDOW_START
from churnwise.sources.tables import read_table

MART_COLUMNS = ["customer_id", "signup_date", "plan", "region", "tenure_days", "recency_days",
                "frequency_30d", "events_7d", "events_prev_7d", "event_type_breadth",
                "support_events_90d", "usage_trend", "monetary_30d", "monetary_90d",
                "transactions_90d", "avg_order_value_90d"]


def deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage events with redelivered copies removed: one row per event_id."""
    return dedupe.dedupe_events(read_table(spark, data_dir, "usage_events"))


def subscriber_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer master merged to one current row per customer, the latest export winning."""
    return dedupe.current_subscribers(read_table(spark, data_dir, "subscribers"))


def lookback_window_events(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Deduplicated usage events inside the 90-day lookback ending at ``as_of``."""
    return feat.lookback_events(deduplicated_events(spark, data_dir), as_of)


def event_activity(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per-customer event recency, windowed counts, breadth, support count and trend."""
    return feat.event_activity_features(deduplicated_events(spark, data_dir), as_of)


def transaction_value(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per-customer spend over 30 and 90 days, payment count and mean amount."""
    payments = dedupe.dedupe_payments(read_table(spark, data_dir, "payments"))
    return feat.transaction_value_features(payments, as_of)


def _rfm(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    subs = subscriber_current_state(spark, data_dir)
    events = deduplicated_events(spark, data_dir)
    payments = dedupe.dedupe_payments(read_table(spark, data_dir, "payments"))
    return feat.rfm_features(subs, events, payments, as_of)


def rfm_features_unlabelled(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One feature row per customer as of ``as_of``, without labels."""
    return _rfm(spark, data_dir, as_of).select(*MART_COLUMNS, "engagement_score")


def labelled_mart(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Unlabelled features inner-joined to the modelling labels, stamped with the run time."""
    return with_labels(_rfm(spark, data_dir, as_of), read_table(spark, data_dir, "modeling_table"))


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of the labelled mart from features and the labels of the modelling table."""
    return feat.attach_labels(features, labels).select(
        *MART_COLUMNS, "churn_30d", "next_30d_revenue", "engagement_score", F.current_timestamp().alias("etl_run_ts"))


def customer_feature_mart(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The labelled mart: overwrites it as Parquet (one run stamp on every row), exports it
    without the stamp as header CSV, and returns the stored rows."""
    from churnwise.session import job_dir
    from churnwise.sources.files import write_csv_export
    path = job_dir(spark, data_dir, "mart")
    labelled_mart(spark, data_dir, as_of).write.mode("overwrite").parquet(f"{path}/parquet")
    stored = spark.read.parquet(f"{path}/parquet")
    write_csv_export(stored.drop("etl_run_ts"), f"{path}/csv")
    return stored


def rule_segment_hints(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rule-based segment (new, engaged, established) from tenure and engagement."""
    rfm = rfm_features_unlabelled(spark, data_dir, as_of)
    return rfm.select("customer_id", "tenure_days", "engagement_score",
                      feat.rule_segment(F.col("tenure_days"), F.col("engagement_score"))
                      .alias("segment_hint"))


def sql_customer_features(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                          window_start: dt.datetime = SQL_WINDOW_START) -> DataFrame:
    """The reporting-database feature query for all customers."""
    subs = subscriber_current_state(spark, data_dir)
    events = deduplicated_events(spark, data_dir)
    payments = dedupe.dedupe_payments(read_table(spark, data_dir, "payments"))
    return feat.sql_customer_features(subs, events, payments, as_of.date(), window_start)


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer count and mean stored tenure per signup month and plan."""
    return feat.signup_cohorts(subscriber_current_state(spark, data_dir))


def backfill_snapshots(spark: SparkSession, data_dir: str,
                       days: Sequence[dt.date] = tuple(BACKFILL_DAYS)) -> DataFrame:
    """Unlabelled feature snapshots for several as-of days, computed in one pass."""
    rfm = _rfm(spark, data_dir, list(days))
    return rfm.select("as_of_date", "customer_id", "tenure_days", *MART_COLUMNS[5:],
                      "engagement_score")


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Store snapshots partitioned by as_of_date; rewriting a day replaces only its partition."""
    (snapshots.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of_date").parquet(path))


def feature_mart_backfill(spark: SparkSession, data_dir: str,
                          days: Sequence[dt.date] = tuple(BACKFILL_DAYS)) -> DataFrame:
    """Backfill month-end snapshots into a partitioned store and return what it holds."""
    from churnwise.session import job_dir
    path = job_dir(spark, data_dir, "feature_snapshots")
    write_snapshots(backfill_snapshots(spark, data_dir, days), path)
    stored = spark.read.parquet(path).where(F.col("as_of_date").isin(list(days)))
    return stored.select("as_of_date", "customer_id", "tenure_days", *MART_COLUMNS[5:],
                         "engagement_score")


def cohort_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """How many customers of each signup month are still active in each later month, and what they pay."""
    return feat.cohort_retention(subscriber_current_state(spark, data_dir), deduplicated_events(spark, data_dir),
                                 dedupe.dedupe_payments(read_table(spark, data_dir, "payments")), as_of)


def plan_revenue_history(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """What each plan earned month by month, by the plan that customers were on when they paid."""
    return feat.revenue_by_plan(read_table(spark, data_dir, "subscribers"),
                                dedupe.dedupe_payments(read_table(spark, data_dir, "payments")), as_of)
