WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM gps_cells),
l AS (SELECT * FROM v WHERE rn = 1),
k AS (SELECT DISTINCT day, row_key FROM l WHERE family = 'STATUS' AND qualifier = 'door' AND value = 'open')
SELECT l.day, l.row_key, l.family, l.qualifier, l.ts, l.value FROM l JOIN k USING (day, row_key)
