-- Forecast metrics of the stand-in prediction monetary_30d.
WITH r AS (
  SELECT next_30d_revenue AS y, monetary_30d AS p FROM modeling_table
  WHERE isfinite(next_30d_revenue) AND isfinite(monetary_30d))
SELECT count(*)::BIGINT AS rows, avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) END AS r2
FROM r
