WITH run AS (
    SELECT DISTINCT ON (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango)
        ketto_toroku_bango, kakutei_chakujun, try_strptime(kaisai_nen || kaisai_tsukihi, '%Y%m%d')::DATE AS day
    FROM jvd_se ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at DESC
), named AS (
    SELECT day, kakutei_chakujun::INT AS finish, (
        SELECT arg_max(struct_pack(owner := banushi_code, trainer := chokyoshi_code), received_at) FROM jvd_um
        WHERE jvd_um.ketto_toroku_bango = run.ketto_toroku_bango AND (received_at AT TIME ZONE 'UTC')::DATE <= run.day
    ) AS who
    FROM run WHERE day IS NOT NULL AND regexp_full_match(kakutei_chakujun, '[0-9]+') AND kakutei_chakujun NOT IN ('00', '99')
)
SELECT who.owner AS banushi_code, who.trainer AS chokyoshi_code, count(*) AS starts, count(*) FILTER (finish = 1) AS wins,
    count(*) FILTER (finish <= 3) AS top3, floor((count(*) FILTER (finish = 1) * 20000 + count(*)) / (2 * count(*))::DOUBLE) / 100 AS win_rate
FROM named GROUP BY ALL
