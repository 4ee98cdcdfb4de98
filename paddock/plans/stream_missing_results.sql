WITH race AS (
    SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango,
        min(received_at) FILTER (data_kubun = '2') AS card_received_at, min(received_at) FILTER (data_kubun = '7') AS result_received_at,
        (try_strptime(kaisai_nen || kaisai_tsukihi, '%Y%m%d') + INTERVAL 7 DAY) AT TIME ZONE 'UTC' AS deadline
    FROM jvd_ra GROUP BY ALL
)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, card_received_at, deadline
FROM race
WHERE card_received_at IS NOT NULL AND (result_received_at IS NULL OR result_received_at >= deadline)
    AND deadline <= (SELECT max(received_at) FROM jvd_ra)
