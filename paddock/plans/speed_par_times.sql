-- Par (median, interpolated) and best finishing time in seconds per course,
-- surface, distance and going code, over valid finishes with a time (MSST).
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), runs AS (
  SELECT ra.keibajo_code,
    substr(ra.track_code, 1, 1) AS track_type,
    CASE WHEN regexp_full_match(ra.kyori, '[0-9]+') THEN TRY_CAST(ra.kyori AS INTEGER) END AS distance,
    CASE WHEN substr(ra.track_code, 1, 1) = '1' THEN ra.babajotai_code_shiba ELSE ra.babajotai_code_dirt END AS going_code,
    CAST(substr(se.soha_time, 1, 1) AS INTEGER) * 600 + CAST(substr(se.soha_time, 2, 2) AS INTEGER) * 10
      + CAST(substr(se.soha_time, 4, 1) AS INTEGER) AS t
  FROM se JOIN ra USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
  WHERE regexp_full_match(se.kakutei_chakujun, '[0-9]+') AND se.kakutei_chakujun NOT IN ('00', '99')
    AND regexp_full_match(se.soha_time, '[0-9]{4}') AND se.soha_time <> '0000'
)
SELECT keibajo_code, track_type, distance, going_code, count(*) AS runs,
  quantile_cont(t, 0.5) / 10.0 AS par_seconds, min(t) / 10.0 AS best_seconds
FROM runs GROUP BY ALL
ORDER BY keibajo_code NULLS LAST, track_type NULLS LAST, distance NULLS LAST, going_code NULLS LAST
