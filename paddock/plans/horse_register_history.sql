WITH record AS (SELECT DISTINCT ketto_toroku_bango, received_at, banushi_code, chokyoshi_code FROM jvd_um),
marked AS (
    SELECT *, row_number() OVER horse = 1 OR lag(banushi_code) OVER horse IS DISTINCT FROM banushi_code
        OR lag(chokyoshi_code) OVER horse IS DISTINCT FROM chokyoshi_code AS opens
    FROM record WINDOW horse AS (PARTITION BY ketto_toroku_bango ORDER BY received_at)
)
SELECT ketto_toroku_bango, banushi_code, chokyoshi_code, received_at AS valid_from,
    lead(received_at) OVER (PARTITION BY ketto_toroku_bango ORDER BY received_at) AS valid_to
FROM marked WHERE opens
