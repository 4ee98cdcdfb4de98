-- Rows, distinct rows, repeats, keys, superseded versions and card-only keys per feed table.
SELECT 'jvd_ra' AS table_name, CAST((SELECT count(*) FROM jvd_ra) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_ra)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM jvd_ra) - (SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_ra)) AS BIGINT) AS repeat_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango FROM jvd_ra)) AS BIGINT) AS key_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_ra)) - (SELECT count(*) FROM (SELECT DISTINCT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango FROM jvd_ra)) AS BIGINT) AS superseded_rows,
  CAST((SELECT count(*) FROM (SELECT * FROM jvd_ra QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1) WHERE data_kubun = '2') AS BIGINT) AS card_only_keys
UNION ALL
SELECT 'jvd_se' AS table_name, CAST((SELECT count(*) FROM jvd_se) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_se)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM jvd_se) - (SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_se)) AS BIGINT) AS repeat_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango FROM jvd_se)) AS BIGINT) AS key_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_se)) - (SELECT count(*) FROM (SELECT DISTINCT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango FROM jvd_se)) AS BIGINT) AS superseded_rows,
  CAST((SELECT count(*) FROM (SELECT * FROM jvd_se QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1) WHERE data_kubun = '2') AS BIGINT) AS card_only_keys
UNION ALL
SELECT 'jvd_um' AS table_name, CAST((SELECT count(*) FROM jvd_um) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_um)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM jvd_um) - (SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_um)) AS BIGINT) AS repeat_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT ketto_toroku_bango FROM jvd_um)) AS BIGINT) AS key_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_um)) - (SELECT count(*) FROM (SELECT DISTINCT ketto_toroku_bango FROM jvd_um)) AS BIGINT) AS superseded_rows,
  CAST(0 AS BIGINT) AS card_only_keys
UNION ALL
SELECT 'jvd_hr' AS table_name, CAST((SELECT count(*) FROM jvd_hr) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_hr)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM jvd_hr) - (SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_hr)) AS BIGINT) AS repeat_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango FROM jvd_hr)) AS BIGINT) AS key_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_hr)) - (SELECT count(*) FROM (SELECT DISTINCT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango FROM jvd_hr)) AS BIGINT) AS superseded_rows,
  CAST((SELECT count(*) FROM (SELECT * FROM jvd_hr QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1) WHERE data_kubun = '2') AS BIGINT) AS card_only_keys
UNION ALL
SELECT 'jvd_hn' AS table_name, CAST((SELECT count(*) FROM jvd_hn) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_hn)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM jvd_hn) - (SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_hn)) AS BIGINT) AS repeat_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT hanshoku_toroku_bango FROM jvd_hn)) AS BIGINT) AS key_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM jvd_hn)) - (SELECT count(*) FROM (SELECT DISTINCT hanshoku_toroku_bango FROM jvd_hn)) AS BIGINT) AS superseded_rows,
  CAST(0 AS BIGINT) AS card_only_keys
