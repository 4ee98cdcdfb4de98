-- Each valid current start with the horse's record on strictly earlier race days.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), v AS (
  SELECT se.kaisai_nen, se.kaisai_tsukihi, se.keibajo_code, se.race_bango, se.ketto_toroku_bango,
    CAST(try_strptime(se.kaisai_nen || se.kaisai_tsukihi, '%Y%m%d') AS DATE) AS race_date,
    CAST(se.kakutei_chakujun AS INTEGER) AS chakujun
  FROM se JOIN ra USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
  WHERE regexp_full_match(se.kakutei_chakujun, '[0-9]+') AND se.kakutei_chakujun NOT IN ('00', '99')
    AND regexp_full_match(se.kaisai_nen || se.kaisai_tsukihi, '[0-9]{8}')
), d AS (SELECT * FROM v WHERE race_date IS NOT NULL)
SELECT a.kaisai_nen, a.kaisai_tsukihi, a.keibajo_code, a.race_bango, a.ketto_toroku_bango, a.race_date, a.chakujun,
  CAST(count(b.race_date) AS BIGINT) AS prior_starts,
  CAST(count(b.race_date) FILTER (WHERE b.chakujun = 1) AS BIGINT) AS prior_wins,
  CAST(count(b.race_date) FILTER (WHERE b.chakujun <= 3) AS BIGINT) AS prior_top3,
  CAST(date_diff('day', max(b.race_date), a.race_date) AS INTEGER) AS days_since_last
FROM d a LEFT JOIN d b ON a.ketto_toroku_bango = b.ketto_toroku_bango AND b.race_date < a.race_date
GROUP BY a.kaisai_nen, a.kaisai_tsukihi, a.keibajo_code, a.race_bango, a.ketto_toroku_bango, a.race_date, a.chakujun
