-- Distance of every current race in right-closed bands (0,1400], (1400,2000], (2000,4000].
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
), x AS (SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, CASE WHEN regexp_full_match(kyori, '[0-9]+') THEN TRY_CAST(kyori AS INTEGER) END AS kyori_value FROM ra)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, kyori_value,
  CASE WHEN kyori_value > 0 AND kyori_value <= 1400 THEN '短距離'
       WHEN kyori_value > 1400 AND kyori_value <= 2000 THEN '中距離'
       WHEN kyori_value > 2000 AND kyori_value <= 4000 THEN '長距離' END AS kyori_bin
FROM x
