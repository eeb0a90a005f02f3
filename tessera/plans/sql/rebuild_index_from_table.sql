WITH idx AS (
  SELECT bus_id, arg_max(line_name, line_no) AS line_name, arg_max(terminal_id, line_no) AS terminal_id
  FROM bus_info GROUP BY bus_id),
lk AS (SELECT terminal_id, max(line_name) AS line_name FROM idx GROUP BY terminal_id),
g AS (
  SELECT day, row_key, value, ts, seq,
         row_number() OVER (PARTITION BY day, row_key ORDER BY ts DESC, seq DESC) AS rn
  FROM gps_cells WHERE qualifier = 'GPSSJ'),
d AS (
  SELECT replace(substr(value, 1, 10), '-', '') AS doc_type, row_key AS doc_id, substr(row_key, 1, 10) AS terminal_id,
         row_key, value AS gps_time,
         row_number() OVER (PARTITION BY replace(substr(value, 1, 10), '-', ''), row_key ORDER BY ts DESC, seq DESC) AS rn2
  FROM g WHERE rn = 1 AND length(row_key) >= 10 AND length(value) >= 10)
SELECT d.doc_type, d.doc_id, d.terminal_id, d.row_key, d.gps_time, lk.line_name
FROM d LEFT JOIN lk ON lk.terminal_id = d.terminal_id WHERE rn2 = 1
