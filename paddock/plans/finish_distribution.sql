-- Finish codes over current starts: count and share, first 20 codes in text order.
WITH se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), total AS (SELECT count(*) AS total FROM se)
SELECT kakutei_chakujun, CAST(count(*) AS BIGINT) AS count, CASE WHEN (max(total.total)) > 0 THEN ((200 * (100 * count(*)) + (max(total.total))) // (2 * (max(total.total)))) / 100.0 END AS percentage
FROM se, total GROUP BY kakutei_chakujun ORDER BY kakutei_chakujun NULLS LAST LIMIT 20
