WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM gps_cells WHERE family = 'GPSDATA' AND qualifier IN ('GPSSJ', 'JD', 'WD'))
SELECT day, row_key,
       max(CASE WHEN qualifier = 'GPSSJ' THEN value END) AS gps_time,
       max(CASE WHEN qualifier = 'JD' THEN value END) AS lon,
       max(CASE WHEN qualifier = 'WD' THEN value END) AS lat
FROM v WHERE rn = 1 GROUP BY day, row_key
