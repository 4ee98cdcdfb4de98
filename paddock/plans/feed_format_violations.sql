-- Bad coded fields of distinct start records, one row per record and field.
WITH d AS (SELECT DISTINCT * FROM jvd_se)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'umaban' AS column_name, umaban AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(umaban, '[0-9]{2}'), false)
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'wakuban' AS column_name, wakuban AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(wakuban, '[0-9]{1}'), false)
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'barei' AS column_name, barei AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(barei, '[0-9]{2}'), false)
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'kishu_code' AS column_name, kishu_code AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(kishu_code, '[0-9]{5}'), false)
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'kakutei_chakujun' AS column_name, kakutei_chakujun AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(kakutei_chakujun, '[0-9]{2}'), false)
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'soha_time' AS column_name, soha_time AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(soha_time, '[0-9]{4}'), false)
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'kohan_3f' AS column_name, kohan_3f AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(kohan_3f, '[0-9]{3}'), false)
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'tansho_odds' AS column_name, tansho_odds AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(tansho_odds, '[0-9]{4}'), false)
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'tansho_ninkijun' AS column_name, tansho_ninkijun AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(tansho_ninkijun, '[0-9]{2}'), false)
UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, received_at, 'bataiju' AS column_name, bataiju AS bad_value FROM d WHERE NOT coalesce(regexp_full_match(bataiju, '[0-9]{3}'), false)
