-- Every horse's valid finishes in date order, numeric results.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), v AS (
  SELECT se.*, ra.kyori, ra.track_code, ra.babajotai_code_shiba, ra.babajotai_code_dirt
  FROM se JOIN ra USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
  WHERE regexp_full_match(kakutei_chakujun, '[0-9]+') AND kakutei_chakujun NOT IN ('00', '99')
)
SELECT ketto_toroku_bango, kaisai_nen || kaisai_tsukihi AS race_date, keibajo_code, race_bango, kyori, track_code,
  CASE WHEN substr(track_code, 1, 1) = '1' THEN babajotai_code_shiba ELSE babajotai_code_dirt END AS baba_jotai, kishu_code, chokyoshi_code, bataiju, zogen_fugo, zogen_sa,
  CASE WHEN regexp_full_match(kakutei_chakujun, '[0-9]+') THEN TRY_CAST(kakutei_chakujun AS INTEGER) END AS chakujun, CASE WHEN regexp_full_match(soha_time, '[0-9]+') THEN TRY_CAST(soha_time AS INTEGER) END AS time, CASE WHEN regexp_full_match(kohan_3f, '[0-9]+') THEN TRY_CAST(kohan_3f AS INTEGER) END AS last_3f,
  CASE WHEN regexp_full_match(tansho_ninkijun, '[0-9]+') THEN TRY_CAST(tansho_ninkijun AS INTEGER) END AS popularity,
  CASE WHEN regexp_full_match(tansho_odds, '[0-9]+') THEN CAST(tansho_odds AS BIGINT) / 10.0 END AS odds
FROM v ORDER BY ketto_toroku_bango, race_date, keibajo_code, race_bango
