-- Rows, conversions and rate per experiment and cleaned variant.
WITH a AS (
  SELECT * FROM ab_assignments
  QUALIFY row_number() OVER (PARTITION BY experiment_id, customer_id ORDER BY logged_at DESC) = 1)
SELECT experiment_id, lower(trim(variant, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS variant, count(*)::BIGINT AS n,
       sum(converted)::BIGINT AS conversions, avg(converted)::DOUBLE AS conversion_rate
FROM a GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
