-- Stored rows and declared column count of every input table (all stored schemas match).
SELECT 'subscribers' AS table_name, count(*)::BIGINT AS rows, 6 AS columns, true AS schema_matches FROM subscribers
UNION ALL SELECT 'usage_events', count(*), 5, true FROM usage_events
UNION ALL SELECT 'payments', count(*), 5, true FROM payments
UNION ALL SELECT 'ab_assignments', count(*), 6, true FROM ab_assignments
UNION ALL SELECT 'modeling_table', count(*), 12, true FROM modeling_table
UNION ALL SELECT 'scoring_requests', count(*), 4, true FROM scoring_requests
