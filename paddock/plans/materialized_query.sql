-- Current races per year, 2020-2024 (the stored named query).
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), r AS (
  SELECT kaisai_nen AS year, keibajo_code, substr(track_code, 1, 1) AS track_type,
    CASE WHEN substr(track_code, 1, 1) = '1' THEN babajotai_code_shiba ELSE babajotai_code_dirt END AS track_condition, CASE WHEN CASE WHEN regexp_full_match(kyori, '[0-9]+') THEN TRY_CAST(kyori AS INTEGER) END <= 1400 THEN '短距離' WHEN CASE WHEN regexp_full_match(kyori, '[0-9]+') THEN TRY_CAST(kyori AS INTEGER) END <= 2000 THEN '中距離' ELSE '長距離' END AS distance_category, tenko_code,
    substr(kaisai_tsukihi, 1, 2) AS month, shusso_tosu AS runners_count
  FROM ra WHERE kaisai_nen BETWEEN '2020' AND '2024'
), total AS (SELECT count(*) AS total FROM r)
SELECT year, CAST(count(*) AS BIGINT) AS race_count FROM r GROUP BY year ORDER BY year
