-- Names of the five feed tables.
SELECT table_name FROM information_schema.tables
WHERE table_name IN ('jvd_ra', 'jvd_se', 'jvd_um', 'jvd_hr', 'jvd_hn') ORDER BY table_name
