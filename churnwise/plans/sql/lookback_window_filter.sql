-- Deduplicated events inside the 90-day lookback ending 2026-09-30 23:59:59.
SELECT * FROM (
  SELECT event_id, customer_id, event_ts, event_type, ingested_at
  FROM usage_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1)
WHERE event_ts BETWEEN TIMESTAMP '2026-07-02 00:00:00' AND TIMESTAMP '2026-09-30 23:59:59'
