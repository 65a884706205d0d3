-- 75/25 split of valid revenue rows by u('split:value', customer_id).
SELECT customer_id, next_30d_revenue,
       CASE WHEN ('0x' || substr(md5('split:value:' || customer_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.25
            THEN 'test' ELSE 'train' END AS split
FROM modeling_table
WHERE isfinite(recency_days) AND isfinite(frequency_30d) AND isfinite(monetary_30d)
  AND isfinite(engagement_score) AND isfinite(usage_trend) AND isfinite(tenure_days)
  AND plan IS NOT NULL AND region IS NOT NULL AND next_30d_revenue IS NOT NULL
