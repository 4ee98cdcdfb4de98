-- Win rate and return on stake per owner over valid finishes of current starts.
WITH se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), v AS (
  SELECT banushi_code, CASE WHEN regexp_full_match(kakutei_chakujun, '[0-9]+') THEN TRY_CAST(kakutei_chakujun AS INTEGER) END AS fin, CASE WHEN regexp_full_match(tansho_odds, '[0-9]+') THEN TRY_CAST(tansho_odds AS BIGINT) END AS odds
  FROM se WHERE regexp_full_match(kakutei_chakujun, '[0-9]+') AND kakutei_chakujun NOT IN ('00', '99')
), g AS (
  SELECT banushi_code, count(*) AS n, count(*) FILTER (WHERE fin = 1) AS wins,
    sum(CASE WHEN fin = 1 THEN odds ELSE 0 END) AS t
  FROM v GROUP BY 1
)
SELECT banushi_code, CAST(n AS BIGINT) AS total_races, CAST(wins AS BIGINT) AS wins,
  CASE WHEN (n) > 0 THEN ((200 * (100 * wins) + (n)) // (2 * (n))) / 100.0 END AS win_rate, CASE WHEN (n) > 0 THEN ((200 * (10 * t) + (n)) // (2 * (n))) / 100.0 END AS roi
FROM g ORDER BY total_races DESC, banushi_code NULLS LAST
