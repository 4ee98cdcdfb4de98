-- Per horse and surface: valid starts, wins, top-3 finishes, win rate and mean
-- finish (exact, half-up to two places) over current starts and races.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), runs AS (
  SELECT se.ketto_toroku_bango, substr(ra.track_code, 1, 1) AS track_type,
    TRY_CAST(se.kakutei_chakujun AS BIGINT) AS fin
  FROM se JOIN ra USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
  WHERE regexp_full_match(se.kakutei_chakujun, '[0-9]+') AND se.kakutei_chakujun NOT IN ('00', '99')
), g AS (
  SELECT ketto_toroku_bango, track_type, count(*) AS n,
    count(*) FILTER (WHERE fin = 1) AS wins, count(*) FILTER (WHERE fin <= 3) AS top3, sum(fin) AS s
  FROM runs GROUP BY ALL
)
SELECT ketto_toroku_bango, track_type,
  CAST(n AS BIGINT) AS starts, CAST(wins AS BIGINT) AS wins, CAST(top3 AS BIGINT) AS top3,
  ((200 * (100 * wins) + n) // (2 * n)) / 100.0 AS win_rate,
  ((200 * s + n) // (2 * n)) / 100.0 AS avg_finish
FROM g
ORDER BY ketto_toroku_bango NULLS LAST, track_type NULLS LAST
