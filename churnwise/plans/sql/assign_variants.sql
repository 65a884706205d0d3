-- Replayable 50/50 assignment of every subscriber to every known experiment.
WITH ids AS (SELECT DISTINCT experiment_id FROM ab_assignments WHERE experiment_id IS NOT NULL),
cust AS (SELECT DISTINCT customer_id FROM subscribers),
u AS (
  SELECT experiment_id, customer_id,
         ('0x' || substr(md5('arm:' || experiment_id || ':' || customer_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM ids, cust)
SELECT experiment_id, customer_id, u::DOUBLE AS u,
       CASE WHEN u < 0.5 THEN 'treatment' ELSE 'control' END AS variant
FROM u
