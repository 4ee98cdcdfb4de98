-- Starts whose result was delivered more than once, with first and last delivery and finish change.
WITH d AS (SELECT DISTINCT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, kakutei_chakujun FROM jvd_se WHERE data_kubun = '7'),
o AS (SELECT *, row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at) AS up,
        row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) AS down,
        count(*) OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango) AS n FROM d)
SELECT f.kaisai_nen, f.kaisai_tsukihi, f.keibajo_code, f.race_bango, f.ketto_toroku_bango,
  CAST(f.n AS BIGINT) AS result_versions, f.received_at AS first_received_at, l.received_at AS last_received_at,
  f.kakutei_chakujun IS DISTINCT FROM l.kakutei_chakujun AS finish_changed
FROM o f JOIN o l USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango)
WHERE f.up = 1 AND l.down = 1 AND f.n >= 2
