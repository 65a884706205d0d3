-- Exact deciles of every finite value in the daily feature history, duplicates dropped.
WITH cells AS (
    UNPIVOT (SELECT recency_days::DOUBLE AS recency_days, frequency_30d::DOUBLE AS frequency_30d, monetary_30d,
                    engagement_score, usage_trend FROM feature_history)
    ON recency_days, frequency_30d, monetary_30d, engagement_score, usage_trend INTO NAME feature VALUE value
), finite AS (
    SELECT feature, value + 0.0 AS value FROM cells WHERE isfinite(value)
)
SELECT f.feature, count(v.value) AS "values",
       list_sort(list_distinct(quantile_cont(v.value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS edges
FROM (VALUES ('recency_days'), ('frequency_30d'), ('monetary_30d'), ('engagement_score'), ('usage_trend')) AS f(feature)
LEFT JOIN finite v ON v.feature = f.feature
GROUP BY f.feature
