-- Null, NaN and infinity counts of every column of every input table.
SELECT 'subscribers' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'signup_date' AS column_name, 'date' AS data_type, count(*) FILTER (WHERE signup_date IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'plan' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE plan IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'region' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE region IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'tenure_days' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE tenure_days IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM subscribers
UNION ALL
SELECT 'usage_events' AS table_name, 'event_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM usage_events
UNION ALL
SELECT 'usage_events' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM usage_events
UNION ALL
SELECT 'usage_events' AS table_name, 'event_ts' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE event_ts IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM usage_events
UNION ALL
SELECT 'usage_events' AS table_name, 'event_type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE event_type IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM usage_events
UNION ALL
SELECT 'usage_events' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE ingested_at IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM usage_events
UNION ALL
SELECT 'payments' AS table_name, 'transaction_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'transaction_ts' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE transaction_ts IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, 'decimal(12,2)' AS data_type, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE ingested_at IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM payments
UNION ALL
SELECT 'ab_assignments' AS table_name, 'experiment_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE experiment_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM ab_assignments
UNION ALL
SELECT 'ab_assignments' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM ab_assignments
UNION ALL
SELECT 'ab_assignments' AS table_name, 'variant' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE variant IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM ab_assignments
UNION ALL
SELECT 'ab_assignments' AS table_name, 'converted' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE converted IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM ab_assignments
UNION ALL
SELECT 'ab_assignments' AS table_name, 'segment_hint' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE segment_hint IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM ab_assignments
UNION ALL
SELECT 'ab_assignments' AS table_name, 'logged_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE logged_at IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM ab_assignments
UNION ALL
SELECT 'modeling_table' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'recency_days' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE recency_days IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'frequency_30d' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE frequency_30d IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'monetary_30d' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE monetary_30d IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE isnan(monetary_30d)))::BIGINT AS nan_count, (count(*) FILTER (WHERE isinf(monetary_30d)))::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'engagement_score' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE engagement_score IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE isnan(engagement_score)))::BIGINT AS nan_count, (count(*) FILTER (WHERE isinf(engagement_score)))::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'usage_trend' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE usage_trend IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE isnan(usage_trend)))::BIGINT AS nan_count, (count(*) FILTER (WHERE isinf(usage_trend)))::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'tenure_days' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE tenure_days IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'plan' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE plan IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'region' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE region IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'churn_30d' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE churn_30d IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'next_30d_revenue' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE next_30d_revenue IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE isnan(next_30d_revenue)))::BIGINT AS nan_count, (count(*) FILTER (WHERE isinf(next_30d_revenue)))::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'modeling_table' AS table_name, 'next_30d_orders' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE next_30d_orders IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM modeling_table
UNION ALL
SELECT 'scoring_requests' AS table_name, 'request_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE request_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM scoring_requests
UNION ALL
SELECT 'scoring_requests' AS table_name, 'received_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE received_at IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM scoring_requests
UNION ALL
SELECT 'scoring_requests' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM scoring_requests
UNION ALL
SELECT 'scoring_requests' AS table_name, 'payload' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE payload IS NULL)::BIGINT AS null_count, (0)::BIGINT AS nan_count, (0)::BIGINT AS infinite_count FROM scoring_requests
