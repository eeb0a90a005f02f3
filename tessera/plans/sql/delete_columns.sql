WITH s AS (
  SELECT day, row_key, family, qualifier, ts, arg_max(value, seq) AS value
  FROM gps_cells GROUP BY day, row_key, family, qualifier, ts)
SELECT day, row_key, family, qualifier, ts, value FROM s AS s
WHERE NOT (s.family = 'GPSDATA' AND s.qualifier IN ('JD', 'WD') AND EXISTS (
  SELECT 1 FROM delete_requests d WHERE d.qualifier IS NOT NULL AND d.ts IS NULL AND d.day = s.day AND d.row_key = s.row_key))
