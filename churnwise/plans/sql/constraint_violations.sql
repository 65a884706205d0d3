-- Declared primary and foreign keys checked as counts of breaking rows or keys.
WITH subs AS (SELECT DISTINCT customer_id FROM subscribers)
SELECT 'subscribers' AS table_name, 'subscribers.customer_id' AS constraint_name, 'primary_key' AS constraint_type,
       ((SELECT count(*) FROM subscribers WHERE customer_id IS NULL)
        + (SELECT count(*) FROM (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))::BIGINT AS violations
UNION ALL
SELECT 'usage_events', 'usage_events.event_id', 'primary_key',
       ((SELECT count(*) FROM usage_events WHERE event_id IS NULL)
        + (SELECT count(*) FROM (SELECT event_id FROM usage_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))::BIGINT
UNION ALL
SELECT 'payments', 'payments.transaction_id', 'primary_key',
       ((SELECT count(*) FROM payments WHERE transaction_id IS NULL)
        + (SELECT count(*) FROM (SELECT transaction_id FROM payments WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))::BIGINT
UNION ALL
SELECT 'ab_assignments', 'ab_assignments.experiment_id,customer_id', 'primary_key',
       ((SELECT count(*) FROM ab_assignments WHERE experiment_id IS NULL OR customer_id IS NULL)
        + (SELECT count(*) FROM (SELECT experiment_id, customer_id FROM ab_assignments
                                 WHERE experiment_id IS NOT NULL AND customer_id IS NOT NULL
                                 GROUP BY 1, 2 HAVING count(*) > 1)))::BIGINT
UNION ALL
SELECT 'usage_events', 'usage_events.customer_id', 'foreign_key',
       (SELECT count(*) FROM usage_events WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subs))::BIGINT
UNION ALL
SELECT 'payments', 'payments.customer_id', 'foreign_key',
       (SELECT count(*) FROM payments WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subs))::BIGINT
UNION ALL
SELECT 'ab_assignments', 'ab_assignments.customer_id', 'foreign_key',
       (SELECT count(*) FROM ab_assignments WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subs))::BIGINT
