-- Simple return on a unit win stake per jockey over every current start, unrounded.
WITH se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
)
SELECT kishu_code, CAST(count(*) AS BIGINT) AS starts,
  CAST(coalesce(sum(CASE WHEN kakutei_chakujun = '01' THEN CASE WHEN regexp_full_match(tansho_odds, '[0-9]+') THEN TRY_CAST(tansho_odds AS BIGINT) END END), 0) AS DOUBLE)
    / 10.0 * 100.0 / count(*) AS roi
FROM se GROUP BY kishu_code
