-- The batch ETL's returned gate report (the mart is written only when it passes).
WITH c AS (SELECT * FROM subscribers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
e AS (SELECT * FROM usage_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1),
r AS (
  SELECT (SELECT count(*) FROM c) AS customers, (SELECT count(*) FROM e) AS events,
         (SELECT count(*) FROM p) AS transactions,
         (SELECT count(*) FROM (SELECT customer_id FROM c GROUP BY 1 HAVING count(*) > 1)) AS duplicate_customer_ids,
         (SELECT count(*) FROM e WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c)) AS orphan_events,
         (SELECT count(*) FROM p WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c)) AS orphan_transactions,
         (SELECT count(*) FROM p WHERE amount < 0) AS negative_transactions,
         (SELECT count(*) FROM e WHERE event_ts > TIMESTAMP '2026-09-30 23:59:59') AS future_events,
         (SELECT count(*) FROM p WHERE transaction_ts > TIMESTAMP '2026-09-30 23:59:59') AS future_transactions)
SELECT customers::BIGINT AS customers, events::BIGINT AS events, transactions::BIGINT AS transactions,
       duplicate_customer_ids::BIGINT AS duplicate_customer_ids, orphan_events::BIGINT AS orphan_events,
       orphan_transactions::BIGINT AS orphan_transactions, negative_transactions::BIGINT AS negative_transactions,
       future_events::BIGINT AS future_events, future_transactions::BIGINT AS future_transactions,
       (duplicate_customer_ids + orphan_events + orphan_transactions + negative_transactions
        + future_events + future_transactions) = 0 AS passed
FROM r
