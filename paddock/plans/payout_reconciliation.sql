-- Win payouts of current payout rows that disagree with the current winner's odds or name no start.
WITH hr AS (
  SELECT * FROM jvd_hr
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), p AS (SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, haraimodoshi_tansho_1a AS umaban, TRY_CAST(haraimodoshi_tansho_1b AS BIGINT) AS payout_yen FROM hr WHERE haraimodoshi_tansho_1a IS NOT NULL AND trim(haraimodoshi_tansho_1a, ' ') <> ''
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, haraimodoshi_tansho_2a AS umaban, TRY_CAST(haraimodoshi_tansho_2b AS BIGINT) AS payout_yen FROM hr WHERE haraimodoshi_tansho_2a IS NOT NULL AND trim(haraimodoshi_tansho_2a, ' ') <> ''
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, haraimodoshi_tansho_3a AS umaban, TRY_CAST(haraimodoshi_tansho_3b AS BIGINT) AS payout_yen FROM hr WHERE haraimodoshi_tansho_3a IS NOT NULL AND trim(haraimodoshi_tansho_3a, ' ') <> ''),
j AS (
  SELECT p.*, s.umaban IS NOT NULL AS has_start,
    CASE WHEN regexp_full_match(s.tansho_odds, '[0-9]{4}') THEN CAST(s.tansho_odds AS BIGINT) * 10 END AS odds_yen
  FROM p LEFT JOIN se s ON s.kaisai_nen = p.kaisai_nen AND s.kaisai_tsukihi = p.kaisai_tsukihi
    AND s.keibajo_code = p.keibajo_code AND s.race_bango = p.race_bango AND s.umaban = p.umaban
), k AS (
  SELECT *, CASE WHEN NOT has_start THEN 'missing_start'
    WHEN odds_yen IS NULL OR odds_yen IS DISTINCT FROM payout_yen THEN 'mismatch' END AS status FROM j
)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, umaban, payout_yen, odds_yen, status FROM k WHERE status IS NOT NULL
