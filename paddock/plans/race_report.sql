-- The seven race reports of 2020-2024 as one long table.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), r AS (
  SELECT kaisai_nen AS year, keibajo_code, substr(track_code, 1, 1) AS track_type,
    CASE WHEN substr(track_code, 1, 1) = '1' THEN babajotai_code_shiba ELSE babajotai_code_dirt END AS track_condition, CASE WHEN CASE WHEN regexp_full_match(kyori, '[0-9]+') THEN TRY_CAST(kyori AS INTEGER) END <= 1400 THEN '短距離' WHEN CASE WHEN regexp_full_match(kyori, '[0-9]+') THEN TRY_CAST(kyori AS INTEGER) END <= 2000 THEN '中距離' ELSE '長距離' END AS distance_category, tenko_code,
    substr(kaisai_tsukihi, 1, 2) AS month, shusso_tosu AS runners_count
  FROM ra WHERE kaisai_nen BETWEEN '2020' AND '2024'
), total AS (SELECT count(*) AS total FROM r)
SELECT 'races_by_year' AS report, year AS key_1, CAST(NULL AS VARCHAR) AS key_2, CAST(count(*) AS BIGINT) AS race_count, CAST(NULL AS DOUBLE) AS percentage FROM r GROUP BY year
UNION ALL SELECT 'races_by_course', keibajo_code, NULL, count(*), NULL FROM r GROUP BY keibajo_code
UNION ALL SELECT 'races_by_track_condition', track_type, track_condition, count(*), CASE WHEN (max(total.total)) > 0 THEN ((200 * (100 * count(*)) + (max(total.total))) // (2 * (max(total.total)))) / 100.0 END FROM r, total GROUP BY track_type, track_condition
UNION ALL SELECT 'races_by_distance', distance_category, track_type, count(*), NULL FROM r GROUP BY distance_category, track_type
UNION ALL SELECT 'races_by_weather', tenko_code, NULL, count(*), CASE WHEN (max(total.total)) > 0 THEN ((200 * (100 * count(*)) + (max(total.total))) // (2 * (max(total.total)))) / 100.0 END FROM r, total GROUP BY tenko_code
UNION ALL SELECT 'races_by_month', month, NULL, count(*), NULL FROM r GROUP BY month
UNION ALL SELECT 'races_by_field_size', runners_count, NULL, count(*), CASE WHEN (max(total.total)) > 0 THEN ((200 * (100 * count(*)) + (max(total.total))) // (2 * (max(total.total)))) / 100.0 END FROM r, total GROUP BY runners_count
ORDER BY report, key_1 NULLS LAST, key_2 NULLS LAST
