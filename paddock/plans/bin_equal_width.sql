-- Body weight of current starts in ten equal-width right-closed bins, 0-based.
WITH se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), v AS (SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, CASE WHEN regexp_full_match(bataiju, '[0-9]+') THEN TRY_CAST(bataiju AS INTEGER) END AS bataiju FROM se),
m AS (SELECT CAST(min(bataiju) AS DOUBLE) AS mn, CAST(max(bataiju) AS DOUBLE) AS mx FROM v),
e AS (SELECT
  CASE WHEN mn = mx THEN mn - CASE WHEN mn = 0 THEN 0.001 ELSE abs(mn) * 0.001 END ELSE mn END AS lo,
  CASE WHEN mn = mx THEN mx + CASE WHEN mx = 0 THEN 0.001 ELSE abs(mx) * 0.001 END ELSE mx END AS hi
  FROM m)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, bataiju,
  CASE WHEN bataiju IS NOT NULL THEN CAST(CASE WHEN lo + 1.0 * ((hi - lo) / 10.0) < CAST(bataiju AS DOUBLE) THEN 1 ELSE 0 END + CASE WHEN lo + 2.0 * ((hi - lo) / 10.0) < CAST(bataiju AS DOUBLE) THEN 1 ELSE 0 END + CASE WHEN lo + 3.0 * ((hi - lo) / 10.0) < CAST(bataiju AS DOUBLE) THEN 1 ELSE 0 END + CASE WHEN lo + 4.0 * ((hi - lo) / 10.0) < CAST(bataiju AS DOUBLE) THEN 1 ELSE 0 END + CASE WHEN lo + 5.0 * ((hi - lo) / 10.0) < CAST(bataiju AS DOUBLE) THEN 1 ELSE 0 END + CASE WHEN lo + 6.0 * ((hi - lo) / 10.0) < CAST(bataiju AS DOUBLE) THEN 1 ELSE 0 END + CASE WHEN lo + 7.0 * ((hi - lo) / 10.0) < CAST(bataiju AS DOUBLE) THEN 1 ELSE 0 END + CASE WHEN lo + 8.0 * ((hi - lo) / 10.0) < CAST(bataiju AS DOUBLE) THEN 1 ELSE 0 END + CASE WHEN lo + 9.0 * ((hi - lo) / 10.0) < CAST(bataiju AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) END AS bataiju_bin
FROM (SELECT v.*, e.lo, e.hi FROM v, e)
