-- Current races of 2010-2023 with the going of their surface.
WITH ra AS (
  SELECT * FROM jvd_ra
  QUALIFY row_number() OVER (PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) = 1
)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, kyori, track_code, tenko_code, CASE WHEN substr(track_code, 1, 1) = '1' THEN babajotai_code_shiba ELSE babajotai_code_dirt END AS baba_jotai, shusso_tosu
FROM ra WHERE kaisai_nen BETWEEN '2010' AND '2023'
ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango
