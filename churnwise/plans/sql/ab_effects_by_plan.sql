-- A/B statistics per experiment and the customer's current cleaned plan (customers not in
-- subscribers, or with a null plan, left out).
-- erfc is evaluated by Simpson's rule on [x, x + 9] with 20000 intervals (error below 1e-13).
WITH a AS (
  SELECT experiment_id, lower(trim(variant, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS variant, converted,
         customer_id
  FROM ab_assignments
  QUALIFY row_number() OVER (PARTITION BY experiment_id, customer_id ORDER BY logged_at DESC) = 1),
plans AS (
  SELECT customer_id, lower(trim(plan, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS plan FROM subscribers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
ap AS (SELECT a.*, plans.plan FROM a JOIN plans USING (customer_id) WHERE plans.plan IS NOT NULL),
arms AS (
  SELECT experiment_id, plan,
         count(*) FILTER (WHERE variant = 'control')::BIGINT AS control_n,
         count(*) FILTER (WHERE variant = 'treatment')::BIGINT AS treatment_n,
         coalesce(sum(converted) FILTER (WHERE variant = 'control'), 0)::BIGINT AS control_conversions,
         coalesce(sum(converted) FILTER (WHERE variant = 'treatment'), 0)::BIGINT AS treatment_conversions
  FROM ap WHERE variant IN ('control', 'treatment') AND converted IS NOT NULL
  GROUP BY experiment_id, plan),
r AS (
  SELECT *, CASE WHEN control_n > 0 THEN control_conversions::DOUBLE / control_n END AS c,
         CASE WHEN treatment_n > 0 THEN treatment_conversions::DOUBLE / treatment_n END AS t,
         (control_conversions + treatment_conversions)::DOUBLE / (control_n + treatment_n) AS p
  FROM arms),
z AS (
  SELECT *,
         CASE WHEN control_n > 0 AND treatment_n > 0
                   AND sqrt(p * (1.0 - p) * (1.0 / control_n + 1.0 / treatment_n)) > 0
              THEN (t - c) / sqrt(p * (1.0 - p) * (1.0 / control_n + 1.0 / treatment_n)) END AS z_score,
         CASE WHEN control_n > 0 AND treatment_n > 0
              THEN sqrt(t * (1.0 - t) / treatment_n + c * (1.0 - c) / control_n) END AS se
  FROM r),
grid AS (SELECT i FROM range(0, 20001) g(i)),
pv AS (
  SELECT experiment_id, plan,
         2.0 / sqrt(pi()) * (9.0 / 20000) / 3.0
         * sum(CASE WHEN i = 0 OR i = 20000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
               * exp(-power(abs(z_score) / sqrt(2.0) + i * 9.0 / 20000, 2))) AS p_value
  FROM z, grid WHERE z_score IS NOT NULL GROUP BY experiment_id, plan),
h AS (
  SELECT z.*, pv.p_value,
         2 * asin(sqrt(c)) - 2 * asin(sqrt(least(c + 0.03, 0.99))) AS cohens_h
  FROM z LEFT JOIN pv USING (experiment_id, plan))
SELECT experiment_id, plan, control_n, treatment_n,
       c AS control_rate, t AS treatment_rate, t - c AS absolute_lift,
       CASE WHEN c <> 0 THEN (t - c) / c END AS relative_lift, z_score, p_value,
       (t - c) - 1.96 * se AS ci95_low, (t - c) + 1.96 * se AS ci95_high,
       coalesce(p_value < 0.05, false) AS significant
FROM h
WHERE control_n + treatment_n > 0
