"""As-of recency, frequency and spend features.

All windows are anchored on one as-of instant (23:59:59 of the as-of day) and on D, midnight of
that day. Lookbacks start at midnight, so "last 30 days" covers D-30 days 00:00 up to the as-of
instant. Several as-of days can be computed in one pass: each row is fanned out to the snapshots
whose lookback contains it (a bounded, literal list of days), then grouped by
(customer_id, as_of_date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import clean_label

LOOKBACK_DAYS = 90
EVENT_COLUMNS = ["recency_days", "frequency_30d", "events_7d", "events_prev_7d",
                 "event_type_breadth", "support_events_90d", "usage_trend"]
SPEND_COLUMNS = ["monetary_30d", "monetary_90d", "transactions_90d", "avg_order_value_90d"]
# Values for customers with no activity in the lookback.
INACTIVE_DEFAULTS = {"recency_days": 90, "frequency_30d": 0, "events_7d": 0,
                     "events_prev_7d": 0, "event_type_breadth": 0, "support_events_90d": 0,
                     "usage_trend": 0.0, "monetary_30d": 0.0, "monetary_90d": 0.0,
                     "transactions_90d": 0, "avg_order_value_90d": 0.0}


def as_of_instant(day: dt.date) -> dt.datetime:
    """The as-of instant of a day: its last second."""
    return dt.datetime(day.year, day.month, day.day, 23, 59, 59)


def _day(as_of: dt.date | dt.datetime) -> dt.date:
    return as_of.date() if isinstance(as_of, dt.datetime) else as_of


def _midnight(day: dt.date, minus_days: int = 0) -> dt.datetime:
    d = day - dt.timedelta(days=minus_days)
    return dt.datetime(d.year, d.month, d.day)


def _ts(value: dt.datetime) -> Column:
    """A literal instant; as text, because a datetime would be read in the driver's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _window_start(day: dt.date, days_before: int, exact_days: bool) -> dt.datetime:
    """Start of a window ending at the as-of instant of ``day``: midnight ``days_before`` days
    before the as-of day, or with ``exact_days`` exactly ``days_before`` x 24 hours before the
    as-of instant."""
    if exact_days:
        return as_of_instant(day) - dt.timedelta(days=days_before)
    return _midnight(day, days_before)


def _fan_out(df: DataFrame, ts_col: str, days: Sequence[dt.date],
             exact_days: bool = False) -> DataFrame:
    """Attach ``as_of_date`` for every snapshot whose lookback holds the row's time.

    One snapshot is a plain filter; several use a bounded explode of a literal array.
    """
    lo = _window_start(min(days), LOOKBACK_DAYS, exact_days)
    hi = as_of_instant(max(days))
    # a range filter the Parquet scan can push down, covering every snapshot
    df = df.where(F.col(ts_col).between(_ts(lo), _ts(hi)))
    if len(days) == 1:
        return df.withColumn("as_of_date", F.lit(days[0]))
    snaps = F.array(*[F.struct(F.lit(d).alias("d"),
                               _ts(_window_start(d, LOOKBACK_DAYS, exact_days)).alias("lo"),
                               _ts(as_of_instant(d)).alias("hi")) for d in days])
    df = (df.withColumn("_snap", F.explode(snaps))
            .where(F.col(ts_col).between(F.col("_snap.lo"), F.col("_snap.hi")))
            .withColumn("as_of_date", F.col("_snap.d")).drop("_snap"))
    return df


def _since(ts_col: str, days_before: int, exact_days: bool = False) -> Column:
    """ts >= the start of the row's snapshot window of ``days_before`` days."""
    if exact_days:
        start = F.col("as_of_date").cast("timestamp_ntz") + F.make_dt_interval(
            F.lit(-days_before), F.lit(23), F.lit(59), F.lit(59))
    else:
        start = F.date_sub(F.col("as_of_date"), days_before).cast("timestamp_ntz")
    return F.col(ts_col) >= start


def _group_keys(days: Sequence[dt.date]) -> list[str]:
    return ["customer_id"] if len(days) == 1 else ["customer_id", "as_of_date"]


def lookback_events(events: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Events with D - 90 days <= event_ts <= as-of instant; rows with null time drop out."""
    day = _day(as_of)
    return events.where(F.col("event_ts").between(_ts(_midnight(day, LOOKBACK_DAYS)),
                                                  _ts(as_of_instant(day))))


def event_activity_features(events: DataFrame, as_of: dt.date | Sequence[dt.date],
                            exact_days: bool = False) -> DataFrame:
    """Per customer (and as-of day): recency, windowed counts, type breadth, support count, trend.

    ``events`` should already be deduplicated. Only rows with a customer and a time inside the
    90-day lookback count. ``as_of`` is one day or a list of days; with a list the result has an
    ``as_of_date`` column. Windows start at midnight by default, so "7 days" spans 8 calendar
    days and "previous 7 days" 7; ``exact_days`` makes every window exactly n x 24 hours.
    """
    days = [_day(as_of)] if isinstance(as_of, (dt.date, dt.datetime)) else [_day(d) for d in as_of]
    ev = events.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "event_ts", clean_label("event_type").alias("event_type"))
    ev = _fan_out(ev, "event_ts", days, exact_days)
    keys = _group_keys(days)
    agg = ev.groupBy(*keys).agg(
        F.max("event_ts").alias("_last"),
        F.count_if(_since("event_ts", 30, exact_days)).alias("frequency_30d"),
        F.count_if(_since("event_ts", 7, exact_days)).alias("events_7d"),
        F.count_if(_since("event_ts", 14, exact_days) & ~_since("event_ts", 7, exact_days))
        .alias("events_prev_7d"),
        F.count_distinct("event_type").alias("event_type_breadth"),
        F.count_if(F.col("event_type") == "support").alias("support_events_90d"),
    )
    if len(days) == 1:
        agg = agg.withColumn("as_of_date", F.lit(days[0]))
    out = agg.select(
        *keys, *(["as_of_date"] if len(days) == 1 else []),
        F.datediff(F.col("as_of_date"), F.to_date("_last")).alias("recency_days"),
        "frequency_30d", "events_7d", "events_prev_7d", "event_type_breadth",
        "support_events_90d",
        ((F.col("events_7d") - F.col("events_prev_7d")).cast("double")
         / F.greatest(F.lit(1), F.col("events_prev_7d")).cast("double")).alias("usage_trend"),
    )
    return out.drop("as_of_date") if len(days) == 1 else out


def transaction_value_features(payments: DataFrame, as_of: dt.date | Sequence[dt.date],
                               exact_days: bool = False) -> DataFrame:
    """Per customer (and as-of day): spend over 30 and 90 days, payment count, mean amount.

    Amounts are summed as exact decimals and reported as doubles; refunds count negatively;
    null amounts add nothing but the payment is still counted.
    """
    days = [_day(as_of)] if isinstance(as_of, (dt.date, dt.datetime)) else [_day(d) for d in as_of]
    pay = payments.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "transaction_ts", "amount")
    pay = _fan_out(pay, "transaction_ts", days, exact_days)
    keys = _group_keys(days)
    agg = pay.groupBy(*keys).agg(
        F.sum(F.when(_since("transaction_ts", 30, exact_days), F.col("amount"))).alias("_m30"),
        F.sum("amount").alias("_m90"),
        F.count(F.lit(1)).alias("transactions_90d"),
        F.count("amount").alias("_n_amount"),
    )
    return agg.select(
        *keys,
        F.coalesce(F.col("_m30").cast("double"), F.lit(0.0)).alias("monetary_30d"),
        F.coalesce(F.col("_m90").cast("double"), F.lit(0.0)).alias("monetary_90d"),
        "transactions_90d",
        F.coalesce(F.col("_m90").cast("double") / F.nullif(F.col("_n_amount"), F.lit(0)),
                   F.lit(0.0)).alias("avg_order_value_90d"),
    )


def engagement_score(frequency_30d: Column, breadth: Column) -> Column:
    """min(1, 0.65 * frequency_30d / 15 + 0.35 * breadth / 4); only the total is capped."""
    return F.least(F.lit(1.0), F.lit(0.65) * frequency_30d.cast("double") / F.lit(15.0)
                   + F.lit(0.35) * breadth.cast("double") / F.lit(4.0))


FEATURE_COLUMNS = ["tenure_days", *EVENT_COLUMNS, *SPEND_COLUMNS, "engagement_score"]


def rfm_features(subscribers_current: DataFrame, events: DataFrame, payments: DataFrame,
                 as_of: dt.date | Sequence[dt.date], exact_days: bool = False) -> DataFrame:
    """Unlabelled feature mart: one row per current subscriber (and as-of day).

    Joins the event and spend aggregates to the customer master on customer_id; inactive
    customers get recency 90 and zeros. tenure_days counts days from signup to the as-of day.
    All three inputs are keyed by customer_id, so with one as-of day the aggregates keep the
    customer_id hash partitioning and the joins reuse it.
    """
    days = [_day(as_of)] if isinstance(as_of, (dt.date, dt.datetime)) else [_day(d) for d in as_of]
    single = len(days) == 1
    ev = event_activity_features(events, days[0] if single else days, exact_days)
    tx = transaction_value_features(payments, days[0] if single else days, exact_days)
    cust = subscribers_current.select("customer_id", "signup_date", "plan", "region")
    if single:
        cust = cust.withColumn("as_of_date", F.lit(days[0]))
        keys = ["customer_id"]
    else:
        cust = cust.withColumn("as_of_date", F.explode(F.array(*[F.lit(d) for d in days])))
        keys = ["customer_id", "as_of_date"]
    joined = cust.join(ev, keys, "left").join(tx, keys, "left").fillna(INACTIVE_DEFAULTS)
    return joined.select(
        "as_of_date", "customer_id", "signup_date", "plan", "region",
        F.datediff(F.col("as_of_date"), F.col("signup_date")).alias("tenure_days"),
        F.col("recency_days").cast("int").alias("recency_days"),
        *[F.col(c) for c in EVENT_COLUMNS[1:]],
        *[F.col(c) for c in SPEND_COLUMNS],
        engagement_score(F.col("frequency_30d"), F.col("event_type_breadth"))
        .alias("engagement_score"),
    )


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of label rows on customer_id: unlabelled customers drop out, and a customer
    with k label rows appears k times."""
    return features.join(labels.select("customer_id", "churn_30d", "next_30d_revenue"),
                         "customer_id", "inner")


def rule_segment(tenure_days: Column, engagement: Column) -> Column:
    """new if tenure < 180, else engaged if engagement > 0.65, else established."""
    return (F.when(tenure_days < 180, F.lit("new"))
             .when(engagement > 0.65, F.lit("engaged"))
             .otherwise(F.lit("established")))


def sql_customer_features(subscribers_current: DataFrame, events: DataFrame,
                          payments: DataFrame, as_of_day: dt.date,
                          window_start: dt.datetime) -> DataFrame:
    """The reporting-database feature set, which differs from the mart on purpose.

    No lookback or upper time bound; frequency counts events from ``window_start``; recency is
    whole 24-hour periods (toward zero) from the last event to midnight of the as-of day, 30 when
    unknown; engagement is the share of all the customer's events that are feature_use; spend
    is an exact decimal sum from ``window_start``.
    """
    d0 = _ts(_midnight(as_of_day))
    start = _ts(window_start)
    ev = (events.where(F.col("customer_id").isNotNull())
          .groupBy("customer_id").agg(
              F.count_if(F.col("event_ts") >= start).alias("frequency_30d"),
              F.max("event_ts").alias("_last"),
              F.count_if(clean_label("event_type") == "feature_use").alias("_feature_use"),
              F.count(F.lit(1)).alias("_events")))
    tx = (payments.where(F.col("customer_id").isNotNull() & (F.col("transaction_ts") >= start))
          .groupBy("customer_id").agg(F.sum("amount").alias("monetary_30d")))
    # whole days toward zero: integral division of the microsecond difference
    recency = F.expr("(unix_micros(cast(_d0 as timestamp)) - unix_micros(cast(_last as timestamp)))"
                     " div 86400000000")
    out = (subscribers_current.select("customer_id", "plan", "region", "tenure_days")
           .join(ev, "customer_id", "left").join(tx, "customer_id", "left")
           .withColumn("_d0", d0))
    return out.select(
        "customer_id", "plan", "region", "tenure_days",
        F.coalesce(recency.cast("int"), F.lit(30)).alias("recency_days"),
        F.coalesce(F.col("frequency_30d"), F.lit(0)).cast("bigint").alias("frequency_30d"),
        F.coalesce(F.col("monetary_30d"), F.lit(0).cast("decimal(22,2)"))
        .cast("decimal(22,2)").alias("monetary_30d"),
        F.coalesce(F.col("_feature_use").cast("double") / F.col("_events").cast("double"),
                   F.lit(0.0)).alias("engagement_score"),
    )


def signup_cohorts(subscribers_current: DataFrame) -> DataFrame:
    """Customers and mean stored tenure per signup month and cleaned plan, nulls last."""
    return (subscribers_current
            .groupBy(F.trunc("signup_date", "month").alias("signup_cohort"),
                     clean_label("plan").alias("plan"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("tenure_days").alias("avg_tenure_days"))
            .orderBy(F.asc_nulls_last("signup_cohort"), F.asc_nulls_last("plan")))


def cohort_retention(subscribers_current: DataFrame, events: DataFrame, payments: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """Activity and revenue of each monthly signup cohort, a row for every month from the signup on in
    which any cohort was active, also if this one was not.

    Facts are reduced to one row per customer and month before they meet the cohorts, so a customer
    with many rows costs no more than others. The grid of cohorts and months has one row per pair of
    months, whatever the number of customers. Customers without a signup date, facts without a time
    and facts after ``as_of`` don't count.
    """
    def monthly(facts: DataFrame, ts: str, *sums: Column) -> DataFrame:
        dated = facts.where(F.col("customer_id").isNotNull() & (F.col(ts) <= _ts(as_of)))
        return dated.groupBy("customer_id", F.to_date(F.date_trunc("month", ts)).alias("activity_month")).agg(
            F.count(F.lit(1)).alias("facts"), *sums)

    cohort = F.to_date(F.date_trunc("month", "signup_date")).alias("signup_cohort")
    members = subscribers_current.where(F.col("signup_date").isNotNull()).select("customer_id", cohort)
    active = members.join(monthly(events, "event_ts"), "customer_id").groupBy("signup_cohort", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    paid = members.join(monthly(payments, "transaction_ts", F.sum("amount").alias("amount")), "customer_id").groupBy(
        "signup_cohort", "activity_month").agg(F.sum("amount").cast("double").alias("revenue"))
    months = active.select("activity_month").distinct()
    sizes = members.groupBy("signup_cohort").agg(F.count(F.lit(1)).alias("customers"))
    grid = sizes.join(months, F.col("activity_month") >= F.col("signup_cohort"))
    keys = ["signup_cohort", "activity_month"]
    return grid.join(active, keys, "left").join(paid, keys, "left").select(
        *keys, "customers", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("customers")).alias("retention_rate"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def revenue_by_plan(versions: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Payments, paying customers and revenue per month and plan, by the plan held at the time of payment.

    ``versions`` are all exported rows of the customers. Each holds from its ``updated_at`` until the
    next, the first also before. ``payments`` hold one row per transaction; those without a time, after
    ``as_of`` or of unknown customers are left out. Refunds count negative, null amounts as nothing.
    """
    own = Window.partitionBy("customer_id").orderBy("updated_at")
    held = versions.dropDuplicates(["customer_id", "updated_at"]).select(
        "customer_id", clean_label("plan").alias("plan"), F.when(F.lag("updated_at").over(own).isNotNull(), F.col("updated_at")).alias("since"),
        F.lead("updated_at").over(own).alias("until"))
    at = F.col("transaction_ts")
    paid = payments.where(at <= F.lit(as_of).cast("timestamp_ntz")).select("customer_id", "transaction_ts", "amount").join(held, "customer_id").where(
        (F.col("since").isNull() | (at >= F.col("since"))) & (F.col("until").isNull() | (at < F.col("until"))))
    month = F.trunc(at.cast("date"), "month").alias("month")
    return (paid.groupBy(month, "plan", "customer_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
            .groupBy("month", "plan").agg(F.sum("n").alias("payments"), F.count("*").alias("paying_customers"),
                                          F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue")))
