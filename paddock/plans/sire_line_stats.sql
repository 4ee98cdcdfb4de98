WITH RECURSIVE stallion AS (
    SELECT DISTINCT ON (hanshoku_toroku_bango) hanshoku_toroku_bango AS id, hanshoku_toroku_bango_chichi AS parent, bamei
    FROM jvd_hn ORDER BY hanshoku_toroku_bango, received_at DESC
), climb(id, ancestor, steps) AS (
    SELECT id, id, 0 FROM stallion
    UNION ALL
    SELECT climb.id, s.parent, steps + 1
    FROM climb JOIN stallion s ON s.id = climb.ancestor JOIN stallion p ON p.id = s.parent
    WHERE trim(s.parent) <> '' AND steps < 100
), line AS (
    SELECT id, CASE WHEN max(steps) < 100 THEN arg_max(ancestor, steps) END AS founder_id FROM climb GROUP BY id
), horse AS (
    SELECT DISTINCT ON (ketto_toroku_bango) ketto_toroku_bango, ketto_joho_01a FROM jvd_um ORDER BY ketto_toroku_bango, received_at DESC
), run AS (
    SELECT DISTINCT ON (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango) ketto_toroku_bango, kakutei_chakujun
    FROM jvd_se ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at DESC
), result AS (
    SELECT founder_id, run.ketto_toroku_bango AS horse, kakutei_chakujun::INT AS finish
    FROM run JOIN horse USING (ketto_toroku_bango) JOIN line ON line.id = ketto_joho_01a
    WHERE regexp_full_match(kakutei_chakujun, '[0-9]+') AND kakutei_chakujun NOT IN ('00', '99')
), totals AS (
    SELECT founder_id, count(DISTINCT horse) AS horses, count(*) AS starts, count(*) FILTER (finish = 1) AS wins
    FROM result GROUP BY founder_id
), sizes AS (SELECT founder_id, count(*) AS stallions FROM line GROUP BY founder_id)
SELECT sizes.founder_id, trim(stallion.bamei, ' ') AS founder_name, stallions, coalesce(horses, 0) AS horses,
    coalesce(starts, 0) AS starts, coalesce(wins, 0) AS wins,
    coalesce(floor((wins * 20000 + starts) / (2 * starts)::DOUBLE) / 100, 0)::DOUBLE AS win_rate
FROM sizes LEFT JOIN totals ON totals.founder_id IS NOT DISTINCT FROM sizes.founder_id
LEFT JOIN stallion ON stallion.id = sizes.founder_id
