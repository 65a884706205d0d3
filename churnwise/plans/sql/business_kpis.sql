-- Churn rate and revenue per user in the current half.
SELECT avg(churn_30d)::DOUBLE AS churn_rate, avg(next_30d_revenue) AS revenue_per_user
FROM modeling_table
WHERE ('0x' || substr(md5('holdout:' || customer_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 >= 0.5
