-- Broken references between current tables, one row per check.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), um AS (
  SELECT * FROM jvd_um
  QUALIFY row_number() OVER (PARTITION BY ketto_toroku_bango ORDER BY received_at DESC) = 1
), hr AS (
  SELECT * FROM jvd_hr
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
)
SELECT 'starts_without_race' AS "check",
  CAST((SELECT count(*) FROM se WHERE NOT EXISTS (SELECT 1 FROM ra WHERE ra.kaisai_nen = se.kaisai_nen AND ra.kaisai_tsukihi = se.kaisai_tsukihi AND ra.keibajo_code = se.keibajo_code AND ra.race_bango = se.race_bango)) AS BIGINT) AS orphan_rows,
  CAST((SELECT count(*) FROM se) AS BIGINT) AS checked_rows
UNION ALL SELECT 'starts_without_horse',
  CAST((SELECT count(*) FROM se WHERE NOT EXISTS (SELECT 1 FROM um WHERE um.ketto_toroku_bango = se.ketto_toroku_bango)) AS BIGINT),
  CAST((SELECT count(*) FROM se) AS BIGINT)
UNION ALL SELECT 'horses_without_sire',
  CAST((SELECT count(*) FROM um WHERE ketto_joho_01a IS NULL OR ketto_joho_01a NOT IN (SELECT hanshoku_toroku_bango FROM jvd_hn WHERE hanshoku_toroku_bango IS NOT NULL)) AS BIGINT),
  CAST((SELECT count(*) FROM um) AS BIGINT)
UNION ALL SELECT 'payouts_without_race',
  CAST((SELECT count(*) FROM hr WHERE NOT EXISTS (SELECT 1 FROM ra WHERE ra.kaisai_nen = hr.kaisai_nen AND ra.kaisai_tsukihi = hr.kaisai_tsukihi AND ra.keibajo_code = hr.keibajo_code AND ra.race_bango = hr.race_bango)) AS BIGINT),
  CAST((SELECT count(*) FROM hr) AS BIGINT)
