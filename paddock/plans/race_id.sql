-- Every current race with its 12-character id.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS race_id FROM ra
