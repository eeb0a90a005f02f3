WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM gps_cells)
SELECT day, row_key, family, qualifier, ts, value FROM v
WHERE rn = 1 AND family = 'STATUS' AND qualifier = 'speed' AND TRY_CAST(value AS BIGINT) >= 60
