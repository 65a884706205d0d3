-- Metrics of the stand-in churn score min(1, recency_days / 60).
WITH r AS (
  SELECT churn_30d AS y, least(1.0, recency_days / 60.0)::DOUBLE AS s FROM modeling_table
  WHERE churn_30d IS NOT NULL AND recency_days IS NOT NULL),
per AS (SELECT s, sum(y) AS pos, count(*) - sum(y) AS neg FROM r GROUP BY s),
run AS (
  SELECT s, pos, neg,
         coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
         sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_at,
         sum(pos + neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_at
  FROM per),
tot AS (SELECT count(*) AS rows, sum(y) AS p, count(*) - sum(y) AS n,
               count(*) FILTER (WHERE s >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE s >= 0.5) AS pp,
               avg((s - y) * (s - y)) AS brier FROM r),
rk AS (SELECT sum(pos * (neg_below + 0.5 * neg)) AS auc_num,
              sum(CASE WHEN pos > 0 THEN pos::DOUBLE * tp_at / n_at END) AS ap_num FROM run),
m AS (
  SELECT rows, p, n, brier, auc_num, ap_num,
         coalesce(CASE WHEN pp > 0 THEN tp::DOUBLE / pp END, 0) AS precision,
         coalesce(CASE WHEN p > 0 THEN tp::DOUBLE / p END, 0) AS recall
  FROM tot, rk)
SELECT rows::BIGINT AS rows,
       CASE WHEN p > 0 AND n > 0 THEN auc_num / (p * n) END AS roc_auc,
       CASE WHEN p > 0 AND n > 0 THEN ap_num / p END AS pr_auc,
       precision, recall,
       coalesce(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END, 0) AS f1,
       brier
FROM m
