-- Reporting-database features: stored tenure, 30-day counts from 2026-09-01, whole-day recency.
WITH cust AS (
  SELECT customer_id, plan, region, tenure_days FROM subscribers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
ev AS (
  SELECT customer_id, event_ts, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS event_type FROM usage_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1),
e AS (
  SELECT customer_id,
         count(*) FILTER (WHERE event_ts >= TIMESTAMP '2026-09-01 00:00:00') AS frequency_30d,
         trunc(epoch_us(TIMESTAMP '2026-09-30 00:00:00' - max(event_ts)) / 86400000000.0) AS recency_days,
         count(*) FILTER (WHERE event_type = 'feature_use')::DOUBLE / count(*) AS engagement_score
  FROM ev WHERE customer_id IS NOT NULL GROUP BY customer_id),
pay AS (
  SELECT customer_id, transaction_ts, amount FROM payments
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1),
t AS (
  SELECT customer_id, sum(amount) AS monetary_30d FROM pay
  WHERE customer_id IS NOT NULL AND transaction_ts >= TIMESTAMP '2026-09-01 00:00:00'
  GROUP BY customer_id)
SELECT c.customer_id, c.plan, c.region, c.tenure_days,
       coalesce(e.recency_days, 30)::INTEGER AS recency_days,
       coalesce(e.frequency_30d, 0)::BIGINT AS frequency_30d,
       coalesce(t.monetary_30d, 0)::DECIMAL(22,2) AS monetary_30d,
       coalesce(e.engagement_score, 0) AS engagement_score
FROM cust c LEFT JOIN e USING (customer_id) LEFT JOIN t USING (customer_id)
