WITH c AS (
  SELECT seq, file_name AS day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM gps_day_lines),
fx AS (SELECT seq, day, f[1] AS row_key, f[2] AS gps_time, f[3] AS lon, f[4] AS lat FROM c WHERE len(f) = 4),
idx AS (
  SELECT bus_id, arg_max(line_name, line_no) AS line_name, arg_max(terminal_id, line_no) AS terminal_id
  FROM bus_info GROUP BY bus_id),
lk AS (SELECT terminal_id, max(line_name) AS line_name FROM idx GROUP BY terminal_id),
pu AS (
  SELECT fx.seq, replace(substr(fx.gps_time, 1, 10), '-', '') AS doc_type, fx.row_key AS doc_id,
         substr(fx.row_key, 1, 10) AS terminal_id, fx.row_key, fx.gps_time, lk.line_name
  FROM fx LEFT JOIN lk ON lk.terminal_id = substr(fx.row_key, 1, 10)
  WHERE fx.day = '20240510' AND length(fx.row_key) >= 10 AND length(fx.gps_time) >= 10)
SELECT doc_type, doc_id,
       arg_max(terminal_id, seq) AS terminal_id, arg_max(row_key, seq) AS row_key,
       arg_max(gps_time, seq) AS gps_time,
       arg_max(line_name, seq) FILTER (WHERE line_name IS NOT NULL) AS line_name
FROM pu GROUP BY doc_type, doc_id
