-- Per-customer spend features over the 90-day lookback ending 2026-09-30 23:59:59.
WITH pay AS (
  SELECT customer_id, transaction_ts, amount FROM payments
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1),
lb AS (
  SELECT * FROM pay WHERE customer_id IS NOT NULL
    AND transaction_ts BETWEEN TIMESTAMP '2026-07-02 00:00:00' AND TIMESTAMP '2026-09-30 23:59:59')
SELECT customer_id,
       coalesce(sum(amount) FILTER (WHERE transaction_ts >= TIMESTAMP '2026-08-31 00:00:00'), 0)::DOUBLE AS monetary_30d,
       coalesce(sum(amount), 0)::DOUBLE AS monetary_90d,
       count(*)::BIGINT AS transactions_90d,
       coalesce(sum(amount)::DOUBLE / nullif(count(amount), 0), 0) AS avg_order_value_90d
FROM lb GROUP BY customer_id
