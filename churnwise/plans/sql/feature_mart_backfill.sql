-- Unlabelled feature snapshots as of 23:59:59 of 2026-07-31, 2026-08-31 and 2026-09-30.
WITH snap AS (
  SELECT d AS as_of_date, CAST(d AS TIMESTAMP) AS d0,
         CAST(d AS TIMESTAMP) + INTERVAL 86399 SECOND AS hi
  FROM (VALUES (DATE '2026-07-31'), (DATE '2026-08-31'), (DATE '2026-09-30')) t(d)),
cust AS (
  SELECT customer_id, signup_date FROM subscribers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
ev AS (
  SELECT customer_id, event_ts, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS event_type FROM usage_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1),
e AS (
  SELECT s.as_of_date, ev.customer_id,
         date_diff('day', CAST(max(ev.event_ts) AS DATE), s.as_of_date) AS recency_days,
         count(*) FILTER (WHERE ev.event_ts >= s.d0 - INTERVAL 30 DAY) AS frequency_30d,
         count(*) FILTER (WHERE ev.event_ts >= s.d0 - INTERVAL 7 DAY) AS events_7d,
         count(*) FILTER (WHERE ev.event_ts >= s.d0 - INTERVAL 14 DAY AND ev.event_ts < s.d0 - INTERVAL 7 DAY) AS events_prev_7d,
         count(DISTINCT ev.event_type) AS event_type_breadth,
         count(*) FILTER (WHERE ev.event_type = 'support') AS support_events_90d
  FROM ev JOIN snap s ON ev.event_ts BETWEEN s.d0 - INTERVAL 90 DAY AND s.hi
  WHERE ev.customer_id IS NOT NULL GROUP BY 1, 2),
pay AS (
  SELECT customer_id, transaction_ts, amount FROM payments
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1),
t AS (
  SELECT s.as_of_date, pay.customer_id,
         coalesce(sum(amount) FILTER (WHERE pay.transaction_ts >= s.d0 - INTERVAL 30 DAY), 0)::DOUBLE AS monetary_30d,
         coalesce(sum(amount), 0)::DOUBLE AS monetary_90d, count(*) AS transactions_90d,
         coalesce(sum(amount)::DOUBLE / nullif(count(amount), 0), 0) AS avg_order_value_90d
  FROM pay JOIN snap s ON pay.transaction_ts BETWEEN s.d0 - INTERVAL 90 DAY AND s.hi
  WHERE pay.customer_id IS NOT NULL GROUP BY 1, 2)
SELECT s.as_of_date, c.customer_id,
       date_diff('day', c.signup_date, s.as_of_date)::INTEGER AS tenure_days,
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
FROM cust c CROSS JOIN snap s
LEFT JOIN e ON e.customer_id = c.customer_id AND e.as_of_date = s.as_of_date
LEFT JOIN t ON t.customer_id = c.customer_id AND t.as_of_date = s.as_of_date
