-- Body weight of current starts scaled to 0..1 over all current starts.
WITH se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), x AS (SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, CASE WHEN regexp_full_match(bataiju, '[0-9]+') THEN TRY_CAST(bataiju AS INTEGER) END AS bataiju FROM se),
s AS (SELECT CAST(min(bataiju) AS DOUBLE) AS lo, CAST(max(bataiju) AS DOUBLE) AS hi FROM x)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, bataiju, CASE WHEN hi <> lo THEN (CAST(bataiju AS DOUBLE) - lo) / (hi - lo) END AS bataiju_norm
FROM x, s
