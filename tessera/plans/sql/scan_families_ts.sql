WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM gps_cells WHERE family IN ('GPSDATA', 'NOTE'))
SELECT day, row_key, family, qualifier, value, ts FROM v WHERE rn = 1
