-- Win odds of current starts standardised by mean and sample deviation.
WITH se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), x AS (SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, CASE WHEN regexp_full_match(tansho_odds, '[0-9]+') THEN CAST(tansho_odds AS BIGINT) / 10.0 END AS odds FROM se),
s AS (SELECT avg(odds) AS m, stddev_samp(odds) AS sd FROM x)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, odds, CASE WHEN sd <> 0 THEN (odds - m) / sd END AS odds_norm FROM x, s
