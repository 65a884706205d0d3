-- PSI and missing rate of live scoring inputs against the whole modelling snapshot.
-- Bins are the snapshot's decile edges, out-of-range request values are dropped.
WITH r AS (
  SELECT * FROM scoring_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
p AS (
  SELECT request_id, received_at, customer_id,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS payload,
         payload IS NULL AS null_payload,
         coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS obj
  FROM r),
f AS (
  SELECT request_id, received_at, customer_id, null_payload, obj,
    CASE WHEN json_type(payload, '$."recency_days"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(payload, '$."recency_days"') AS DOUBLE)
         WHEN json_type(payload, '$."recency_days"') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(payload, '$."recency_days"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(payload, '$."recency_days"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS DOUBLE) END AS v_recency_days,
    (json_type(payload, '$."recency_days"') IS NULL OR json_type(payload, '$."recency_days"') = 'NULL') AS m_recency_days,
    CASE WHEN json_type(payload, '$."frequency_30d"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(payload, '$."frequency_30d"') AS DOUBLE)
         WHEN json_type(payload, '$."frequency_30d"') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(payload, '$."frequency_30d"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(payload, '$."frequency_30d"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS DOUBLE) END AS v_frequency_30d,
    (json_type(payload, '$."frequency_30d"') IS NULL OR json_type(payload, '$."frequency_30d"') = 'NULL') AS m_frequency_30d,
    CASE WHEN json_type(payload, '$."monetary_30d"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(payload, '$."monetary_30d"') AS DOUBLE)
         WHEN json_type(payload, '$."monetary_30d"') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(payload, '$."monetary_30d"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(payload, '$."monetary_30d"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS DOUBLE) END AS v_monetary_30d,
    (json_type(payload, '$."monetary_30d"') IS NULL OR json_type(payload, '$."monetary_30d"') = 'NULL') AS m_monetary_30d,
    CASE WHEN json_type(payload, '$."engagement_score"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(payload, '$."engagement_score"') AS DOUBLE)
         WHEN json_type(payload, '$."engagement_score"') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(payload, '$."engagement_score"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(payload, '$."engagement_score"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS DOUBLE) END AS v_engagement_score,
    (json_type(payload, '$."engagement_score"') IS NULL OR json_type(payload, '$."engagement_score"') = 'NULL') AS m_engagement_score,
    CASE WHEN json_type(payload, '$."usage_trend"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(payload, '$."usage_trend"') AS DOUBLE)
         WHEN json_type(payload, '$."usage_trend"') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(payload, '$."usage_trend"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(payload, '$."usage_trend"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS DOUBLE) END AS v_usage_trend,
    (json_type(payload, '$."usage_trend"') IS NULL OR json_type(payload, '$."usage_trend"') = 'NULL') AS m_usage_trend,
    CASE WHEN json_type(payload, '$."tenure_days"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(payload, '$."tenure_days"') AS DOUBLE)
         WHEN json_type(payload, '$."tenure_days"') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(payload, '$."tenure_days"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(payload, '$."tenure_days"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS DOUBLE) END AS v_tenure_days,
    (json_type(payload, '$."tenure_days"') IS NULL OR json_type(payload, '$."tenure_days"') = 'NULL') AS m_tenure_days,
    CASE WHEN json_type(payload, '$."plan"') = 'VARCHAR' THEN lower(trim(json_extract_string(payload, '$."plan"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) END AS v_plan,
    (json_type(payload, '$."plan"') IS NULL OR json_type(payload, '$."plan"') = 'NULL') AS m_plan,
    CASE WHEN json_type(payload, '$."region"') = 'VARCHAR' THEN lower(trim(json_extract_string(payload, '$."region"'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) END AS v_region,
    (json_type(payload, '$."region"') IS NULL OR json_type(payload, '$."region"') = 'NULL') AS m_region
  FROM p),
g AS (
  SELECT *, CASE WHEN null_payload THEN 'null_payload'
                 WHEN NOT obj THEN 'malformed_json'
                 WHEN m_recency_days THEN 'missing_recency_days'
                 WHEN NOT (v_recency_days IS NOT NULL AND isfinite(v_recency_days)) THEN 'invalid_recency_days'
                 WHEN m_frequency_30d THEN 'missing_frequency_30d'
                 WHEN NOT (v_frequency_30d IS NOT NULL AND isfinite(v_frequency_30d)) THEN 'invalid_frequency_30d'
                 WHEN m_monetary_30d THEN 'missing_monetary_30d'
                 WHEN NOT (v_monetary_30d IS NOT NULL AND isfinite(v_monetary_30d)) THEN 'invalid_monetary_30d'
                 WHEN m_engagement_score THEN 'missing_engagement_score'
                 WHEN NOT (v_engagement_score IS NOT NULL AND isfinite(v_engagement_score)) THEN 'invalid_engagement_score'
                 WHEN m_usage_trend THEN 'missing_usage_trend'
                 WHEN NOT (v_usage_trend IS NOT NULL AND isfinite(v_usage_trend)) THEN 'invalid_usage_trend'
                 WHEN m_tenure_days THEN 'missing_tenure_days'
                 WHEN NOT (v_tenure_days IS NOT NULL AND isfinite(v_tenure_days)) THEN 'invalid_tenure_days'
                 WHEN m_plan THEN 'missing_plan'
                 WHEN NOT (v_plan IS NOT NULL) THEN 'invalid_plan'
                 WHEN m_region THEN 'missing_region'
                 WHEN NOT (v_region IS NOT NULL) THEN 'invalid_region' END AS reason
  FROM f),
v AS (
  SELECT request_id, received_at, customer_id,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN v_recency_days END AS recency_days, CASE WHEN reason IS NULL THEN v_frequency_30d END AS frequency_30d, CASE WHEN reason IS NULL THEN v_monetary_30d END AS monetary_30d, CASE WHEN reason IS NULL THEN v_engagement_score END AS engagement_score, CASE WHEN reason IS NULL THEN v_usage_trend END AS usage_trend, CASE WHEN reason IS NULL THEN v_tenure_days END AS tenure_days, CASE WHEN reason IS NULL THEN v_plan END AS plan, CASE WHEN reason IS NULL THEN v_region END AS region
FROM g),
long AS (
  SELECT 'baseline' AS half, 'recency_days' AS feature, recency_days::DOUBLE AS v FROM modeling_table
  UNION ALL SELECT 'baseline' AS half, 'frequency_30d' AS feature, frequency_30d::DOUBLE AS v FROM modeling_table
  UNION ALL SELECT 'baseline' AS half, 'monetary_30d' AS feature, monetary_30d::DOUBLE AS v FROM modeling_table
  UNION ALL SELECT 'baseline' AS half, 'engagement_score' AS feature, engagement_score::DOUBLE AS v FROM modeling_table
  UNION ALL SELECT 'baseline' AS half, 'usage_trend' AS feature, usage_trend::DOUBLE AS v FROM modeling_table
  UNION ALL SELECT 'current', 'recency_days', recency_days FROM v WHERE status = 'accepted'
  UNION ALL SELECT 'current', 'frequency_30d', frequency_30d FROM v WHERE status = 'accepted'
  UNION ALL SELECT 'current', 'monetary_30d', monetary_30d FROM v WHERE status = 'accepted'
  UNION ALL SELECT 'current', 'engagement_score', engagement_score FROM v WHERE status = 'accepted'
  UNION ALL SELECT 'current', 'usage_trend', usage_trend FROM v WHERE status = 'accepted'),
fin AS (SELECT * FROM long WHERE v IS NOT NULL AND isfinite(v)),
e AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM fin WHERE half = 'baseline' GROUP BY feature),
tagged AS (
  SELECT f2.feature, f2.half,
         CASE WHEN len(e.edges) >= 2 AND f2.v >= e.edges[1] AND f2.v <= e.edges[len(e.edges)]
              THEN greatest(1, len(list_filter(e.edges, lambda x: x < f2.v))) END AS bin
  FROM fin f2 JOIN e USING (feature)),
kept AS (SELECT feature, half, count(bin) AS n, count(*) AS total, count(*) - count(bin) AS dropped
         FROM tagged GROUP BY 1, 2),
bins AS (SELECT feature, unnest(range(1, len(edges))) AS bin FROM e WHERE len(edges) >= 2),
cnt AS (SELECT feature, half, bin, count(*) AS c FROM tagged WHERE bin IS NOT NULL GROUP BY 1, 2, 3),
shares AS (
  SELECT b.feature, b.bin,
         coalesce(cb.c, 0)::DOUBLE / kb.n + 1e-6 AS es, coalesce(cc.c, 0)::DOUBLE / kc.n + 1e-6 AS a
  FROM bins b
  JOIN kept kb ON kb.feature = b.feature AND kb.half = 'baseline'
  JOIN kept kc ON kc.feature = b.feature AND kc.half = 'current'
  LEFT JOIN cnt cb ON cb.feature = b.feature AND cb.half = 'baseline' AND cb.bin = b.bin
  LEFT JOIN cnt cc ON cc.feature = b.feature AND cc.half = 'current' AND cc.bin = b.bin),
psi_f AS (SELECT feature, sum((a - es) * ln(a / es)) AS psi FROM shares GROUP BY feature),
miss AS (
  SELECT 'recency_days' AS feature, avg(CASE WHEN m_recency_days OR v_recency_days IS NULL OR NOT isfinite(v_recency_days) OR NOT obj OR null_payload THEN 1.0 ELSE 0.0 END) AS current_missing_rate FROM f
  UNION ALL SELECT 'frequency_30d' AS feature, avg(CASE WHEN m_frequency_30d OR v_frequency_30d IS NULL OR NOT isfinite(v_frequency_30d) OR NOT obj OR null_payload THEN 1.0 ELSE 0.0 END) AS current_missing_rate FROM f
  UNION ALL SELECT 'monetary_30d' AS feature, avg(CASE WHEN m_monetary_30d OR v_monetary_30d IS NULL OR NOT isfinite(v_monetary_30d) OR NOT obj OR null_payload THEN 1.0 ELSE 0.0 END) AS current_missing_rate FROM f
  UNION ALL SELECT 'engagement_score' AS feature, avg(CASE WHEN m_engagement_score OR v_engagement_score IS NULL OR NOT isfinite(v_engagement_score) OR NOT obj OR null_payload THEN 1.0 ELSE 0.0 END) AS current_missing_rate FROM f
  UNION ALL SELECT 'usage_trend' AS feature, avg(CASE WHEN m_usage_trend OR v_usage_trend IS NULL OR NOT isfinite(v_usage_trend) OR NOT obj OR null_payload THEN 1.0 ELSE 0.0 END) AS current_missing_rate FROM f)
SELECT e.feature, CASE WHEN len(e.edges) >= 2 THEN psi_f.psi END AS psi,
       CASE WHEN kc.total > 0 THEN kc.dropped::DOUBLE / kc.total END AS current_dropped_share,
       miss.current_missing_rate
FROM e LEFT JOIN psi_f USING (feature) LEFT JOIN kept kc ON kc.feature = e.feature AND kc.half = 'current'
LEFT JOIN miss ON miss.feature = e.feature
