-- The eight-field profile of every input table, keyed by its first column, instant 2026-09-30 23:59:59.
SELECT 'subscribers' AS table_name, count(*)::BIGINT AS rows, 6::INTEGER AS columns, (count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE signup_date IS NULL) + count(*) FILTER (WHERE plan IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE tenure_days IS NULL) + count(*) FILTER (WHERE updated_at IS NULL))::BIGINT AS missing_cells, (count(*) - count(DISTINCT customer_id) - (CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END))::BIGINT AS duplicate_ids, (count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE tenure_days IS NULL))::BIGINT AS infinite_values, (0)::BIGINT AS negative_monetary, (count(*) FILTER (WHERE signup_date > DATE '2026-09-30'))::BIGINT AS future_signup_dates, []::VARCHAR[] AS target_leakage_candidates FROM subscribers
UNION ALL
SELECT 'usage_events' AS table_name, count(*)::BIGINT AS rows, 5::INTEGER AS columns, (count(*) FILTER (WHERE event_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE event_ts IS NULL) + count(*) FILTER (WHERE event_type IS NULL) + count(*) FILTER (WHERE ingested_at IS NULL))::BIGINT AS missing_cells, (count(*) - count(DISTINCT event_id) - (CASE WHEN count(*) FILTER (WHERE event_id IS NULL) > 0 THEN 1 ELSE 0 END))::BIGINT AS duplicate_ids, (count(*) FILTER (WHERE event_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL))::BIGINT AS infinite_values, (0)::BIGINT AS negative_monetary, (NULL)::BIGINT AS future_signup_dates, []::VARCHAR[] AS target_leakage_candidates FROM usage_events
UNION ALL
SELECT 'payments' AS table_name, count(*)::BIGINT AS rows, 5::INTEGER AS columns, (count(*) FILTER (WHERE transaction_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE transaction_ts IS NULL) + count(*) FILTER (WHERE amount IS NULL) + count(*) FILTER (WHERE ingested_at IS NULL))::BIGINT AS missing_cells, (count(*) - count(DISTINCT transaction_id) - (CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END))::BIGINT AS duplicate_ids, (count(*) FILTER (WHERE transaction_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE amount IS NULL))::BIGINT AS infinite_values, (0)::BIGINT AS negative_monetary, (NULL)::BIGINT AS future_signup_dates, []::VARCHAR[] AS target_leakage_candidates FROM payments
UNION ALL
SELECT 'ab_assignments' AS table_name, count(*)::BIGINT AS rows, 6::INTEGER AS columns, (count(*) FILTER (WHERE experiment_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE variant IS NULL) + count(*) FILTER (WHERE converted IS NULL) + count(*) FILTER (WHERE segment_hint IS NULL) + count(*) FILTER (WHERE logged_at IS NULL))::BIGINT AS missing_cells, (count(*) - count(DISTINCT experiment_id) - (CASE WHEN count(*) FILTER (WHERE experiment_id IS NULL) > 0 THEN 1 ELSE 0 END))::BIGINT AS duplicate_ids, (count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE converted IS NULL))::BIGINT AS infinite_values, (0)::BIGINT AS negative_monetary, (NULL)::BIGINT AS future_signup_dates, []::VARCHAR[] AS target_leakage_candidates FROM ab_assignments
UNION ALL
SELECT 'modeling_table' AS table_name, count(*)::BIGINT AS rows, 12::INTEGER AS columns, (count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE recency_days IS NULL) + count(*) FILTER (WHERE frequency_30d IS NULL) + count(*) FILTER (WHERE monetary_30d IS NULL OR isnan(monetary_30d)) + count(*) FILTER (WHERE engagement_score IS NULL OR isnan(engagement_score)) + count(*) FILTER (WHERE usage_trend IS NULL OR isnan(usage_trend)) + count(*) FILTER (WHERE tenure_days IS NULL) + count(*) FILTER (WHERE plan IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE churn_30d IS NULL) + count(*) FILTER (WHERE next_30d_revenue IS NULL OR isnan(next_30d_revenue)) + count(*) FILTER (WHERE next_30d_orders IS NULL))::BIGINT AS missing_cells, (count(*) - count(DISTINCT customer_id) - (CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END))::BIGINT AS duplicate_ids, (count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE recency_days IS NULL) + count(*) FILTER (WHERE frequency_30d IS NULL) + count(*) FILTER (WHERE monetary_30d IS NULL OR NOT isfinite(monetary_30d)) + count(*) FILTER (WHERE engagement_score IS NULL OR NOT isfinite(engagement_score)) + count(*) FILTER (WHERE usage_trend IS NULL OR NOT isfinite(usage_trend)) + count(*) FILTER (WHERE tenure_days IS NULL) + count(*) FILTER (WHERE churn_30d IS NULL) + count(*) FILTER (WHERE next_30d_revenue IS NULL OR NOT isfinite(next_30d_revenue)) + count(*) FILTER (WHERE next_30d_orders IS NULL))::BIGINT AS infinite_values, (count(*) FILTER (WHERE monetary_30d < 0 AND NOT isnan(monetary_30d)))::BIGINT AS negative_monetary, (NULL)::BIGINT AS future_signup_dates, ['next_30d_orders'] AS target_leakage_candidates FROM modeling_table
UNION ALL
SELECT 'scoring_requests' AS table_name, count(*)::BIGINT AS rows, 4::INTEGER AS columns, (count(*) FILTER (WHERE request_id IS NULL) + count(*) FILTER (WHERE received_at IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE payload IS NULL))::BIGINT AS missing_cells, (count(*) - count(DISTINCT request_id) - (CASE WHEN count(*) FILTER (WHERE request_id IS NULL) > 0 THEN 1 ELSE 0 END))::BIGINT AS duplicate_ids, (count(*) FILTER (WHERE request_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL))::BIGINT AS infinite_values, (0)::BIGINT AS negative_monetary, (NULL)::BIGINT AS future_signup_dates, []::VARCHAR[] AS target_leakage_candidates FROM scoring_requests
