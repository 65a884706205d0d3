-- Customers and mean stored tenure per signup month and cleaned plan.
WITH cust AS (
  SELECT * FROM subscribers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
SELECT date_trunc('month', signup_date)::DATE AS signup_cohort, lower(trim(plan, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS plan,
       count(*)::BIGINT AS customers, avg(tenure_days)::DOUBLE AS avg_tenure_days
FROM cust GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
