WITH s AS (
  SELECT day, row_key, family, qualifier, ts, arg_max(value, seq) AS value
  FROM gps_cells GROUP BY day, row_key, family, qualifier, ts)
SELECT day, row_key, family, qualifier, ts, value FROM s AS s
WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests d WHERE d.day = s.day AND d.row_key = s.row_key AND (
    d.family IS NULL
    OR (d.qualifier IS NULL AND d.family = s.family)
    OR (d.ts IS NULL AND d.family = s.family AND d.qualifier = s.qualifier)
    OR (d.family = s.family AND d.qualifier = s.qualifier AND d.ts = s.ts)))
