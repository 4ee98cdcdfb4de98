-- Distinct result records per race year: count, late (over a day) count and share, worst delay.
WITH d AS (SELECT DISTINCT * FROM jvd_se WHERE data_kubun = '7'),
x AS (
  SELECT kaisai_nen,
    date_diff('day', CAST(try_strptime(kaisai_nen || kaisai_tsukihi, '%Y%m%d') AS DATE),
              CAST(timezone('UTC', received_at) AS DATE)) AS delay
  FROM d WHERE regexp_full_match(kaisai_nen || kaisai_tsukihi, '[0-9]{8}')
)
SELECT kaisai_nen, CAST(count(*) AS BIGINT) AS result_rows, CAST(count(*) FILTER (WHERE delay > 1) AS BIGINT) AS late_rows,
  CASE WHEN (count(*)) > 0 THEN ((200 * (100 * count(*) FILTER (WHERE delay > 1)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS late_share, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM x WHERE delay IS NOT NULL GROUP BY kaisai_nen ORDER BY kaisai_nen
