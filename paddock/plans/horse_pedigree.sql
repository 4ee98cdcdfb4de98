-- One pedigree row per current horse, sire and dam's sire named from the current stallion register.
WITH um AS (
  SELECT * FROM jvd_um
  QUALIFY row_number() OVER (PARTITION BY ketto_toroku_bango ORDER BY received_at DESC) = 1
), hn AS (
  SELECT * FROM jvd_hn
  QUALIFY row_number() OVER (PARTITION BY hanshoku_toroku_bango ORDER BY received_at DESC) = 1
)
SELECT u.ketto_toroku_bango, trim(u.bamei, ' ') AS bamei, u.ketto_joho_01a AS sire_id,
  trim(s.bamei, ' ') AS sire_name, trim(s.bamei_eng, ' ') AS sire_name_latin,
  u.ketto_joho_05a AS damsire_id, trim(d.bamei, ' ') AS damsire_name,
  u.ketto_joho_02a AS dam_id, trim(u.ketto_joho_02b, ' ') AS dam_name
FROM um u
LEFT JOIN hn s ON s.hanshoku_toroku_bango = u.ketto_joho_01a
LEFT JOIN hn d ON d.hanshoku_toroku_bango = u.ketto_joho_05a
