-- Columns of the feed tables with type and position.
SELECT table_name, column_name,
  CASE WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE 'string' END AS data_type,
  CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name IN ('jvd_ra', 'jvd_se', 'jvd_um', 'jvd_hr', 'jvd_hn')
ORDER BY table_name, position
