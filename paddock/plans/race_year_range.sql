-- Smallest and largest race year and the number of distinct years.
SELECT min(kaisai_nen) AS min_year, max(kaisai_nen) AS max_year, CAST(count(DISTINCT kaisai_nen) AS BIGINT) AS year_count FROM jvd_ra
