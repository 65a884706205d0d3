-- One row per customer: the latest exported version.
SELECT customer_id, signup_date, plan, region, tenure_days, updated_at
FROM subscribers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
