-- Raw duplicate keys and rows per table under its declared key.
WITH k AS (
  SELECT 'subscribers' AS t, ['customer_id'] AS key_columns, count(*) AS n FROM subscribers GROUP BY customer_id
  UNION ALL SELECT 'usage_events', ['event_id'], count(*) FROM usage_events GROUP BY event_id
  UNION ALL SELECT 'payments', ['transaction_id'], count(*) FROM payments GROUP BY transaction_id
  UNION ALL SELECT 'ab_assignments', ['experiment_id', 'customer_id'], count(*) FROM ab_assignments GROUP BY experiment_id, customer_id
  UNION ALL SELECT 'modeling_table', ['customer_id'], count(*) FROM modeling_table GROUP BY customer_id
  UNION ALL SELECT 'scoring_requests', ['request_id'], count(*) FROM scoring_requests GROUP BY request_id),
w AS (
  SELECT 'subscribers' AS t, count(*) AS d FROM (SELECT DISTINCT * FROM subscribers)
  UNION ALL SELECT 'usage_events', count(*) FROM (SELECT DISTINCT * FROM usage_events)
  UNION ALL SELECT 'payments', count(*) FROM (SELECT DISTINCT * FROM payments)
  UNION ALL SELECT 'ab_assignments', count(*) FROM (SELECT DISTINCT * FROM ab_assignments)
  UNION ALL SELECT 'modeling_table', count(*) FROM (SELECT DISTINCT * FROM modeling_table)
  UNION ALL SELECT 'scoring_requests', count(*) FROM (SELECT DISTINCT * FROM scoring_requests)),
s AS (
  SELECT t, any_value(key_columns) AS key_columns, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_keys,
         count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_keys
  FROM k GROUP BY t)
SELECT s.t AS table_name, key_columns, rows, distinct_keys, duplicate_keys,
       (rows - distinct_keys)::BIGINT AS surplus_rows, (rows - w.d)::BIGINT AS exact_duplicate_rows
FROM s JOIN w USING (t)
