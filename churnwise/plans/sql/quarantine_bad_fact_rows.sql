-- Status of every stored event and payment: clean, or quarantined with the first failing check.
WITH s AS (SELECT DISTINCT customer_id FROM subscribers),
facts AS (
  SELECT 'usage_events' AS source_table, event_id AS row_id, ingested_at, customer_id, event_ts AS ts,
         lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS event_type, NULL::DECIMAL(12,2) AS amount,
         row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS copy
  FROM usage_events
  UNION ALL
  SELECT 'payments', transaction_id, ingested_at, customer_id, transaction_ts, NULL, amount,
         row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at)
  FROM payments),
r AS (
  SELECT source_table, row_id, ingested_at,
         CASE WHEN copy > 1 THEN 'duplicate'
              WHEN customer_id IS NULL THEN 'null_customer'
              WHEN customer_id NOT IN (SELECT customer_id FROM s) THEN 'unknown_customer'
              WHEN ts IS NULL THEN 'null_time'
              WHEN ts > TIMESTAMP '2026-09-30 23:59:59' THEN 'future_time'
              WHEN source_table = 'usage_events'
                   AND (event_type IS NULL OR event_type NOT IN ('login', 'search', 'feature_use', 'support'))
                   THEN 'unknown_type'
              WHEN source_table = 'payments' AND amount IS NULL THEN 'null_amount'
              WHEN source_table = 'payments' AND amount < 0 THEN 'negative_amount' END AS reason
  FROM facts)
SELECT source_table, row_id, ingested_at,
       CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason
FROM r
