-- Stored events and payments whose customer is null or not a subscriber.
SELECT 'usage_events' AS source_table, event_id AS row_id, customer_id FROM usage_events
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM subscribers)
UNION ALL
SELECT 'payments', transaction_id, customer_id FROM payments
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM subscribers)
