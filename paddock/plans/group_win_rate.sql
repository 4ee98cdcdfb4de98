-- Simple win percentage per jockey over every current start, unrounded.
WITH se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
)
SELECT kishu_code, CAST(count(*) AS BIGINT) AS starts,
  CAST(100.0 * count(*) FILTER (WHERE kakutei_chakujun = '01') AS DOUBLE) / count(*) AS win_rate
FROM se GROUP BY kishu_code
