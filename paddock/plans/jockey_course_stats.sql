-- Jockey 22867's statistics by course, surface and distance band, as of the current year over 5 years.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), v AS (
  SELECT se.kishu_code, se.keibajo_code, substr(ra.track_code, 1, 1) AS track_type,
    CASE WHEN CASE WHEN regexp_full_match(ra.kyori, '[0-9]+') THEN TRY_CAST(ra.kyori AS INTEGER) END <= 1400 THEN '短距離' WHEN CASE WHEN regexp_full_match(ra.kyori, '[0-9]+') THEN TRY_CAST(ra.kyori AS INTEGER) END <= 2000 THEN '中距離' ELSE '長距離' END AS distance_category,
    CASE WHEN regexp_full_match(se.kakutei_chakujun, '[0-9]+') THEN TRY_CAST(se.kakutei_chakujun AS INTEGER) END AS fin, CASE WHEN regexp_full_match(se.tansho_odds, '[0-9]+') THEN TRY_CAST(se.tansho_odds AS BIGINT) END AS odds
  FROM se JOIN ra USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
  WHERE regexp_full_match(se.kakutei_chakujun, '[0-9]+') AND se.kakutei_chakujun NOT IN ('00', '99') AND se.kishu_code = '22867'
    AND CASE WHEN regexp_full_match(se.kaisai_nen, '[0-9]+') THEN TRY_CAST(se.kaisai_nen AS INTEGER) END >= year(current_date) - 5
), g AS (
  SELECT kishu_code, keibajo_code, track_type, distance_category,
    count(*) AS n, count(*) FILTER (WHERE fin = 1) AS wins, count(*) FILTER (WHERE fin <= 3) AS top3,
    sum(CASE WHEN fin = 1 THEN odds ELSE 0 END) AS t,
    count(*) FILTER (WHERE fin = 1 AND odds IS NOT NULL) AS wo
  FROM v GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
), m AS (SELECT *, CASE WHEN (n) > 0 THEN ((200 * (10 * t) + (n)) // (2 * (n))) / 100.0 END AS roi FROM g)
SELECT kishu_code, keibajo_code, track_type, distance_category,
  CAST(n AS BIGINT) AS total_races, CAST(wins AS BIGINT) AS wins, CAST(top3 AS BIGINT) AS top3,
  CASE WHEN (n) > 0 THEN ((200 * (100 * wins) + (n)) // (2 * (n))) / 100.0 END AS win_rate, CASE WHEN (n) > 0 THEN ((200 * (100 * top3) + (n)) // (2 * (n))) / 100.0 END AS top3_rate,
  CASE WHEN wo > 0 THEN CASE WHEN (10 * wo) > 0 THEN ((200 * (t) + (10 * wo)) // (2 * (10 * wo))) / 100.0 END END AS avg_win_odds, roi, CASE WHEN roi >= 200 THEN 'S' WHEN roi >= 100 THEN 'A' WHEN roi >= 70 THEN 'B' WHEN roi >= 50 THEN 'C' ELSE 'D' END AS roi_rank
FROM m
ORDER BY roi DESC NULLS FIRST, kishu_code NULLS LAST, keibajo_code NULLS LAST, track_type NULLS LAST, distance_category NULLS LAST
