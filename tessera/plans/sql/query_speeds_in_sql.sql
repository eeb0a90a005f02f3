WITH latest AS (
  SELECT * FROM gps_cells WHERE family = 'STATUS' AND qualifier = 'speed'
  QUALIFY row_number() OVER (PARTITION BY day, row_key ORDER BY ts DESC, seq DESC) = 1),
lines AS (SELECT terminal_id, max(line_name) AS line_name FROM bus_info GROUP BY terminal_id)
SELECT day, line_name, substr(row_key, 12, 2) AS hour, count(*) AS readings, avg(value::INT) AS mean_speed
FROM latest JOIN lines ON substr(row_key, 1, 10) = terminal_id
WHERE regexp_full_match(value, '[0-9]{1,9}') AND row_key >= '3201' AND row_key < '3202' AND length(row_key) >= 13
GROUP BY ALL
