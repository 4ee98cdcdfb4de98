-- Count and share of current races by surface and going, 2020-2024.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), r AS (
  SELECT kaisai_nen AS year, keibajo_code, substr(track_code, 1, 1) AS track_type,
    CASE WHEN substr(track_code, 1, 1) = '1' THEN babajotai_code_shiba ELSE babajotai_code_dirt END AS track_condition, CASE WHEN CASE WHEN regexp_full_match(kyori, '[0-9]+') THEN TRY_CAST(kyori AS INTEGER) END <= 1400 THEN '短距離' WHEN CASE WHEN regexp_full_match(kyori, '[0-9]+') THEN TRY_CAST(kyori AS INTEGER) END <= 2000 THEN '中距離' ELSE '長距離' END AS distance_category, tenko_code,
    substr(kaisai_tsukihi, 1, 2) AS month, shusso_tosu AS runners_count
  FROM ra WHERE kaisai_nen BETWEEN '2020' AND '2024'
), total AS (SELECT count(*) AS total FROM r)
SELECT track_type, CASE track_type WHEN '1' THEN '芝' WHEN '2' THEN 'ダート' ELSE 'その他' END AS track_name, track_condition, CASE track_condition WHEN '1' THEN '良' WHEN '2' THEN '稍重' WHEN '3' THEN '重' WHEN '4' THEN '不良' ELSE track_condition END AS condition_name,
  CAST(count(*) AS BIGINT) AS race_count, CASE WHEN (max(total.total)) > 0 THEN ((200 * (100 * count(*)) + (max(total.total))) // (2 * (max(total.total)))) / 100.0 END AS percentage
FROM r, total GROUP BY track_type, track_condition ORDER BY track_type NULLS LAST, track_condition NULLS LAST
