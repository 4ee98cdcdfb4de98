-- One wide row per current start of a 2010-2023 race, with parents.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), um AS (
  SELECT * FROM jvd_um
  QUALIFY row_number() OVER (PARTITION BY ketto_toroku_bango ORDER BY received_at DESC) = 1
)
SELECT r.kaisai_nen, r.kaisai_tsukihi, r.keibajo_code, r.race_bango, r.kyori, r.track_code, r.tenko_code,
  CASE WHEN substr(r.track_code, 1, 1) = '1' THEN r.babajotai_code_shiba ELSE r.babajotai_code_dirt END AS baba_jotai,
  r.shusso_tosu, s.ketto_toroku_bango, trim(s.bamei, ' ') AS bamei, s.wakuban, s.umaban, s.kishu_code,
  trim(s.kishumei_ryakusho, ' ') AS kishumei_ryakusho, s.chokyoshi_code,
  trim(s.chokyoshimei_ryakusho, ' ') AS chokyoshimei_ryakusho, s.barei, s.seibetsu_code, s.bataiju,
  s.zogen_fugo, s.zogen_sa, s.blinker_shiyo_kubun, s.kakutei_chakujun, s.soha_time, s.kohan_3f,
  s.tansho_odds, s.tansho_ninkijun, u.seinengappi, u.ketto_joho_01a AS chichiuma_id,
  trim(u.ketto_joho_01b, ' ') AS chichiuma_name, u.ketto_joho_02a AS hahauma_id,
  trim(u.ketto_joho_02b, ' ') AS hahauma_name
FROM ra r
JOIN se s ON r.kaisai_nen = s.kaisai_nen AND r.kaisai_tsukihi = s.kaisai_tsukihi
  AND r.keibajo_code = s.keibajo_code AND r.race_bango = s.race_bango
LEFT JOIN um u ON s.ketto_toroku_bango = u.ketto_toroku_bango
WHERE r.kaisai_nen BETWEEN '2010' AND '2023'
ORDER BY 1, 2, 3, 4, s.wakuban NULLS LAST, s.umaban NULLS LAST, s.ketto_toroku_bango NULLS LAST
