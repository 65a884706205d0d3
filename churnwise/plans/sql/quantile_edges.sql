-- Decile edges of each monitored feature in the baseline half, duplicates dropped.
WITH base AS (
  SELECT * FROM modeling_table
  WHERE ('0x' || substr(md5('holdout:' || customer_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.5),
long AS (
  SELECT 'recency_days' AS feature, recency_days::DOUBLE AS v FROM base
  UNION ALL SELECT 'frequency_30d', frequency_30d::DOUBLE FROM base
  UNION ALL SELECT 'monetary_30d', monetary_30d FROM base
  UNION ALL SELECT 'engagement_score', engagement_score FROM base
  UNION ALL SELECT 'usage_trend', usage_trend FROM base),
q AS (
  SELECT feature, quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS qs
  FROM long WHERE v IS NOT NULL AND isfinite(v) GROUP BY feature)
SELECT feature, list_sort(list_distinct(qs)) AS edges FROM q
