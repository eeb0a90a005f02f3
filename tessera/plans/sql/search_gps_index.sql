WITH times AS (
  SELECT day, row_key, value, 0 AS late, ts, seq FROM gps_cells WHERE family = 'GPSDATA' AND qualifier = 'GPSSJ'
  UNION ALL SELECT day, row_key, value, 1, 0, seq FROM late_cells WHERE family = 'GPSDATA' AND qualifier = 'GPSSJ'),
lines AS (SELECT terminal_id, max(line_name) AS line_name FROM bus_info GROUP BY terminal_id),
docs AS (
  SELECT day, row_key, substr(row_key, 1, 10) AS terminal_id, value AS gps_time, line_name
  FROM times LEFT JOIN lines ON substr(row_key, 1, 10) = lines.terminal_id
  WHERE (day, row_key) NOT IN (SELECT (day, row_key) FROM delete_requests)
  QUALIFY row_number() OVER (PARTITION BY day, row_key ORDER BY late DESC, ts DESC, seq DESC) = 1),
puts AS (SELECT unnest(cells) AS c FROM put_batches),
searches AS (
  SELECT 'line_name' AS field, line_name AS value FROM bus_info WHERE terminal_id = '3201460912'
  UNION SELECT 'terminal_id', substr(row_key, 1, 10) FROM gps_cells WHERE family = 'NOTE'
  UNION SELECT 'gps_time', c.value FROM puts WHERE c.qualifier = 'GPSSJ' AND c.value IS NOT NULL)
SELECT field, value, day, row_key, terminal_id, gps_time, line_name FROM searches JOIN docs
ON value = CASE field WHEN 'line_name' THEN line_name WHEN 'terminal_id' THEN terminal_id ELSE gps_time END
