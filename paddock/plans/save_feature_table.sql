-- Current races, all columns, as stored and read back.
SELECT * FROM jvd_ra
QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
