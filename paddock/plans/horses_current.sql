-- Latest delivered version of every jvd_um key, all columns unchanged.
SELECT * FROM jvd_um
QUALIFY row_number() OVER (PARTITION BY ketto_toroku_bango ORDER BY received_at DESC) = 1
