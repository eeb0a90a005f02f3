WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM gps_cells WHERE ((family = 'GPSDATA' AND qualifier IN ('GPSSJ', 'JD')) OR (family = 'STATUS' AND qualifier = 'speed')))
SELECT day, row_key, family, qualifier, value FROM v WHERE rn = 1
