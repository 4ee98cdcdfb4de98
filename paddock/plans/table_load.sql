-- Every stored start row, exact repeats kept.
SELECT * FROM jvd_se
