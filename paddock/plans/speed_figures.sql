WITH race AS (
    SELECT DISTINCT ON (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango) *
    FROM jvd_ra ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, received_at DESC
), start AS (
    SELECT DISTINCT ON (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango) *
    FROM jvd_se ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at DESC
), run AS (
    SELECT start.kaisai_nen, start.kaisai_tsukihi, start.keibajo_code, start.race_bango, start.ketto_toroku_bango,
        substr(track_code, 1, 1) AS surface, kyori::INT AS distance,
        600 * substr(soha_time, 1, 1)::INT + 10 * substr(soha_time, 2, 2)::INT + substr(soha_time, 4, 1)::INT AS tenths
    FROM start JOIN race USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
    WHERE regexp_full_match(kakutei_chakujun, '[0-9]+') AND kakutei_chakujun NOT IN ('00', '99')
        AND regexp_full_match(soha_time, '[0-9]{4}') AND soha_time <> '0000'
        AND regexp_full_match(kyori, '[0-9]+') AND try_cast(kyori AS INT) > 0 AND track_code <> ''
), timed AS (
    SELECT *, median(tenths) OVER (PARTITION BY keibajo_code, surface, distance) AS par FROM run
), gained AS (
    SELECT *, (par - tenths) * 1000 / distance AS gain FROM timed
), rated AS (
    SELECT *, median(gain) OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, surface) AS day_variant FROM gained
)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, par, day_variant, gain - day_variant AS speed_figure
FROM rated
