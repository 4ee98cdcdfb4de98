-- Current races per course in 2020-2024, as the example parameterised query computes.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
)
SELECT keibajo_code, CAST(count(*) AS BIGINT) AS race_count FROM ra
WHERE kaisai_nen BETWEEN '2020' AND '2024' GROUP BY keibajo_code ORDER BY keibajo_code
