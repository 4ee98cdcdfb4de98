-- Latest delivered version of every jvd_se key, all columns unchanged.
SELECT * FROM jvd_se
QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
