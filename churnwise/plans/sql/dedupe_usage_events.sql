-- One row per event_id: the earliest-ingested copy.
SELECT event_id, customer_id, event_ts, event_type, ingested_at
FROM usage_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
