WITH race AS (
    SELECT DISTINCT ON (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango) *
    FROM jvd_ra ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, received_at DESC
), run AS (
    SELECT DISTINCT ON (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango) *
    FROM jvd_se ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at DESC
), horse AS (
    SELECT DISTINCT ON (ketto_toroku_bango) * FROM jvd_um ORDER BY ketto_toroku_bango, received_at DESC
), rows AS (
    SELECT run.kaisai_nen, run.kaisai_tsukihi, run.keibajo_code, run.race_bango, run.ketto_toroku_bango,
        try_strptime(run.kaisai_nen || run.kaisai_tsukihi, '%Y%m%d')::DATE AS race_date,
        run.kishu_code, run.chokyoshi_code, horse.ketto_joho_01a AS sire, substr(race.track_code, 1, 1) AS surface,
        coalesce(regexp_full_match(run.kakutei_chakujun, '[0-9]+') AND run.kakutei_chakujun NOT IN ('00', '99'), false) AS valid,
        CASE WHEN regexp_full_match(run.kakutei_chakujun, '[0-9]+') THEN try_cast(run.kakutei_chakujun AS INT) END AS finish
    FROM run JOIN race USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
    LEFT JOIN horse ON horse.ketto_toroku_bango = run.ketto_toroku_bango
), dated AS (SELECT * FROM rows WHERE race_date IS NOT NULL)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, race_date,
    count(*) FILTER (valid) OVER horse AS horse_starts,
    count(*) FILTER (valid AND finish = 1) OVER horse AS horse_wins,
    CASE WHEN kishu_code IS NOT NULL AND keibajo_code IS NOT NULL THEN count(*) FILTER (valid) OVER jockey END AS jockey_starts,
    CASE WHEN kishu_code IS NOT NULL AND keibajo_code IS NOT NULL THEN count(*) FILTER (valid AND finish = 1) OVER jockey END AS jockey_wins,
    CASE WHEN chokyoshi_code IS NOT NULL THEN count(*) FILTER (valid) OVER trainer END AS trainer_starts,
    CASE WHEN chokyoshi_code IS NOT NULL THEN count(*) FILTER (valid AND finish = 1) OVER trainer END AS trainer_wins,
    CASE WHEN sire IS NOT NULL AND surface IS NOT NULL THEN count(*) FILTER (valid) OVER sire END AS sire_starts,
    CASE WHEN sire IS NOT NULL AND surface IS NOT NULL THEN count(*) FILTER (valid AND finish = 1) OVER sire END AS sire_wins
FROM dated
WINDOW
    horse AS (PARTITION BY ketto_toroku_bango ORDER BY race_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    jockey AS (PARTITION BY kishu_code, keibajo_code ORDER BY race_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    trainer AS (PARTITION BY chokyoshi_code ORDER BY race_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    sire AS (PARTITION BY sire, surface ORDER BY race_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
