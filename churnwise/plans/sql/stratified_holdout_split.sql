-- Per churn value, customers in ascending (u('split', id), id) go to test until the test rows
-- reach ceil(0.25 x that value's rows); a customer's rows stay together.
WITH valid AS (
  SELECT customer_id, churn_30d FROM modeling_table
  WHERE isfinite(recency_days) AND isfinite(frequency_30d) AND isfinite(monetary_30d)
    AND isfinite(engagement_score) AND isfinite(usage_trend) AND isfinite(tenure_days)
    AND plan IS NOT NULL AND region IS NOT NULL AND churn_30d IS NOT NULL),
per AS (
  SELECT churn_30d, customer_id, count(*) AS k,
         ('0x' || substr(md5('split:' || customer_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM valid GROUP BY 1, 2),
ranked AS (
  SELECT *, coalesce(sum(k) OVER (PARTITION BY churn_30d ORDER BY u, customer_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(k) OVER (PARTITION BY churn_30d) AS label_rows
  FROM per)
SELECT v.customer_id, v.churn_30d,
       CASE WHEN r.before < ceil(0.25 * r.label_rows) THEN 'test' ELSE 'train' END AS split
FROM valid v JOIN ranked r USING (churn_30d, customer_id)
