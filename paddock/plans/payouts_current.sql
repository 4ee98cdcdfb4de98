-- Latest delivered version of every jvd_hr key, all columns unchanged.
SELECT * FROM jvd_hr
QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
