-- Per-customer event features over the 90-day lookback ending 2026-09-30 23:59:59.
WITH ev AS (
  SELECT customer_id, event_ts, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS event_type
  FROM usage_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1),
lb AS (
  SELECT * FROM ev WHERE customer_id IS NOT NULL
    AND event_ts BETWEEN TIMESTAMP '2026-07-02 00:00:00' AND TIMESTAMP '2026-09-30 23:59:59'),
agg AS (
  SELECT customer_id,
         date_diff('day', CAST(max(event_ts) AS DATE), DATE '2026-09-30')::INTEGER AS recency_days,
         count(*) FILTER (WHERE event_ts >= TIMESTAMP '2026-08-31 00:00:00')::BIGINT AS frequency_30d,
         count(*) FILTER (WHERE event_ts >= TIMESTAMP '2026-09-23 00:00:00')::BIGINT AS events_7d,
         count(*) FILTER (WHERE event_ts >= TIMESTAMP '2026-09-16 00:00:00'
                          AND event_ts < TIMESTAMP '2026-09-23 00:00:00')::BIGINT AS events_prev_7d,
         count(DISTINCT event_type)::BIGINT AS event_type_breadth,
         count(*) FILTER (WHERE event_type = 'support')::BIGINT AS support_events_90d
  FROM lb GROUP BY customer_id)
SELECT *, (events_7d - events_prev_7d)::DOUBLE / greatest(1, events_prev_7d) AS usage_trend FROM agg
