-- Every current start with its id: race id, underscore, horse id.
WITH se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango || '_' || ketto_toroku_bango AS horse_race_id FROM se
