-- Win and top-3 rates by starting bracket per course, surface and going code,
-- over valid finishes of current starts joined to their current race.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), runs AS (
  SELECT
    ra.keibajo_code,
    substr(ra.track_code, 1, 1) AS track_type,
    CASE WHEN substr(ra.track_code, 1, 1) = '1' THEN ra.babajotai_code_shiba ELSE ra.babajotai_code_dirt END AS going_code,
    se.wakuban,
    TRY_CAST(se.kakutei_chakujun AS INTEGER) AS fin
  FROM se JOIN ra USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
  WHERE regexp_full_match(se.kakutei_chakujun, '[0-9]+') AND se.kakutei_chakujun NOT IN ('00', '99')
), g AS (
  SELECT keibajo_code, track_type, going_code, wakuban, count(*) AS n,
    count(*) FILTER (WHERE fin = 1) AS wins, count(*) FILTER (WHERE fin <= 3) AS top3
  FROM runs GROUP BY ALL
)
SELECT keibajo_code, track_type, going_code, wakuban,
  CAST(n AS BIGINT) AS starts, CAST(wins AS BIGINT) AS wins, CAST(top3 AS BIGINT) AS top3,
  ((200 * (100 * wins) + n) // (2 * n)) / 100.0 AS win_rate,
  ((200 * (100 * top3) + n) // (2 * n)) / 100.0 AS top3_rate
FROM g
ORDER BY keibajo_code NULLS LAST, track_type NULLS LAST, going_code NULLS LAST, wakuban NULLS LAST
