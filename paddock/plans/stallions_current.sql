-- Latest delivered version of every jvd_hn key, all columns unchanged.
SELECT * FROM jvd_hn
QUALIFY row_number() OVER (PARTITION BY hanshoku_toroku_bango ORDER BY received_at DESC) = 1
