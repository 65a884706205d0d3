-- Unlabelled feature mart as of 2026-09-30 23:59:59, one row per current subscriber.
WITH cust AS (
  SELECT customer_id, signup_date, plan, region FROM subscribers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
ev AS (
  SELECT customer_id, event_ts, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS event_type
  FROM usage_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1),
e AS (
  SELECT customer_id,
         date_diff('day', CAST(max(event_ts) AS DATE), DATE '2026-09-30') AS recency_days,
         count(*) FILTER (WHERE event_ts >= TIMESTAMP '2026-08-31 00:00:00') AS frequency_30d,
         count(*) FILTER (WHERE event_ts >= TIMESTAMP '2026-09-23 00:00:00') AS events_7d,
         count(*) FILTER (WHERE event_ts >= TIMESTAMP '2026-09-16 00:00:00'
                          AND event_ts < TIMESTAMP '2026-09-23 00:00:00') AS events_prev_7d,
         count(DISTINCT event_type) AS event_type_breadth,
         count(*) FILTER (WHERE event_type = 'support') AS support_events_90d
  FROM ev WHERE customer_id IS NOT NULL
    AND event_ts BETWEEN TIMESTAMP '2026-07-02 00:00:00' AND TIMESTAMP '2026-09-30 23:59:59'
  GROUP BY customer_id),
pay AS (
  SELECT customer_id, transaction_ts, amount FROM payments
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1),
t AS (
  SELECT customer_id,
         coalesce(sum(amount) FILTER (WHERE transaction_ts >= TIMESTAMP '2026-08-31 00:00:00'), 0)::DOUBLE AS monetary_30d,
         coalesce(sum(amount), 0)::DOUBLE AS monetary_90d,
         count(*) AS transactions_90d,
         coalesce(sum(amount)::DOUBLE / nullif(count(amount), 0), 0) AS avg_order_value_90d
  FROM pay WHERE customer_id IS NOT NULL
    AND transaction_ts BETWEEN TIMESTAMP '2026-07-02 00:00:00' AND TIMESTAMP '2026-09-30 23:59:59'
  GROUP BY customer_id)
SELECT c.customer_id, c.signup_date, c.plan, c.region,
       date_diff('day', c.signup_date, DATE '2026-09-30')::INTEGER AS tenure_days,
       coalesce(e.recency_days, 90)::INTEGER AS recency_days,
       coalesce(e.frequency_30d, 0)::BIGINT AS frequency_30d,
       coalesce(e.events_7d, 0)::BIGINT AS events_7d,
       coalesce(e.events_prev_7d, 0)::BIGINT AS events_prev_7d,
       coalesce(e.event_type_breadth, 0)::BIGINT AS event_type_breadth,
       coalesce(e.support_events_90d, 0)::BIGINT AS support_events_90d,
       coalesce((e.events_7d - e.events_prev_7d)::DOUBLE / greatest(1, e.events_prev_7d), 0) AS usage_trend,
       coalesce(t.monetary_30d, 0) AS monetary_30d, coalesce(t.monetary_90d, 0) AS monetary_90d,
       coalesce(t.transactions_90d, 0)::BIGINT AS transactions_90d,
       coalesce(t.avg_order_value_90d, 0) AS avg_order_value_90d,
       least(1.0, 0.65 * coalesce(e.frequency_30d, 0) / 15.0 + 0.35 * coalesce(e.event_type_breadth, 0) / 4.0)::DOUBLE AS engagement_score
FROM cust c LEFT JOIN e USING (customer_id) LEFT JOIN t USING (customer_id)
