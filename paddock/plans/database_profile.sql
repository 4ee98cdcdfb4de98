-- Size, shape and race-year span of every feed table.
WITH c AS (SELECT 'jvd_ra' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(19 AS INTEGER) AS column_count FROM jvd_ra
UNION ALL SELECT 'jvd_se' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(42 AS INTEGER) AS column_count FROM jvd_se
UNION ALL SELECT 'jvd_um' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(19 AS INTEGER) AS column_count FROM jvd_um
UNION ALL SELECT 'jvd_hr' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(36 AS INTEGER) AS column_count FROM jvd_hr
UNION ALL SELECT 'jvd_hn' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(14 AS INTEGER) AS column_count FROM jvd_hn),
y AS (SELECT 'jvd_ra' AS table_name, min(kaisai_nen) AS min_year, max(kaisai_nen) AS max_year,
  CAST(count(DISTINCT kaisai_nen) AS BIGINT) AS year_count FROM jvd_ra)
SELECT c.table_name, c.row_count, c.column_count, y.min_year, y.max_year, y.year_count
FROM c LEFT JOIN y USING (table_name)
