-- Sire performance by surface and going over current records, default
-- thresholds (3 horses, 10 races); rounding is exact half-up on integers.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), se AS (
  SELECT * FROM jvd_se
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango ORDER BY received_at DESC) = 1
), um AS (
  SELECT * FROM jvd_um
  QUALIFY row_number() OVER (PARTITION BY ketto_toroku_bango ORDER BY received_at DESC) = 1
), runs AS (
  SELECT
    um.ketto_joho_01a AS sire_id,
    trim(um.ketto_joho_01b, ' ') AS sire_name,
    substr(ra.track_code, 1, 1) AS track_type,
    CASE WHEN substr(ra.track_code, 1, 1) = '1' THEN ra.babajotai_code_shiba ELSE ra.babajotai_code_dirt END AS going,
    se.ketto_toroku_bango AS horse,
    TRY_CAST(se.kakutei_chakujun AS INTEGER) AS fin,
    CASE WHEN regexp_full_match(se.tansho_odds, '[0-9]+') THEN TRY_CAST(se.tansho_odds AS BIGINT) END AS odds,
    CASE WHEN regexp_full_match(se.tansho_ninkijun, '[0-9]+') THEN TRY_CAST(se.tansho_ninkijun AS BIGINT) END AS pop
  FROM se
  JOIN ra USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
  JOIN um USING (ketto_toroku_bango)
  WHERE regexp_full_match(se.kakutei_chakujun, '[0-9]+') AND se.kakutei_chakujun NOT IN ('00', '99')
), g AS (
  SELECT
    sire_id, sire_name, track_type,
    CASE going WHEN '1' THEN '良' WHEN '2' THEN '稍重' WHEN '3' THEN '重' WHEN '4' THEN '不良' ELSE going END AS track_condition,
    count(DISTINCT horse) AS horses_count,
    count(*) AS total_races,
    count(*) FILTER (WHERE fin = 1) AS wins,
    sum(CASE WHEN fin = 1 THEN odds ELSE 0 END) AS t,
    count(*) FILTER (WHERE fin = 1 AND odds IS NOT NULL) AS wo,
    sum(pop) AS ps,
    count(pop) AS pn
  FROM runs
  GROUP BY 1, 2, 3, 4
  HAVING count(DISTINCT horse) >= 3 AND count(*) >= 10
), m AS (
  SELECT *,
    CASE WHEN total_races > 0 THEN ((200 * 10 * t + total_races) // (2 * total_races)) / 100.0 END AS roi
  FROM g
)
SELECT
  sire_id, sire_name, track_type, track_condition,
  CAST(horses_count AS BIGINT) AS horses_count,
  CAST(total_races AS BIGINT) AS total_races,
  CAST(wins AS BIGINT) AS wins,
  ((200 * 100 * wins + total_races) // (2 * total_races)) / 100.0 AS win_rate,
  CASE WHEN pn > 0 THEN ((200 * ps + pn) // (2 * pn)) / 100.0 END AS avg_popularity,
  CASE WHEN wo > 0 THEN ((200 * t + 10 * wo) // (20 * wo)) / 100.0 END AS avg_win_odds,
  roi,
  CASE WHEN roi >= 200 THEN 'S' WHEN roi >= 100 THEN 'A' WHEN roi >= 70 THEN 'B' WHEN roi >= 50 THEN 'C' ELSE 'D' END AS roi_rank
FROM m
ORDER BY roi DESC NULLS FIRST, sire_id NULLS LAST, sire_name NULLS LAST, track_type NULLS LAST, track_condition NULLS LAST
