WITH c AS (
  SELECT seq, file_name AS day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM gps_day_lines),
fx AS (SELECT seq, day, f[1] AS row_key, f[2] AS gps_time, f[3] AS lon, f[4] AS lat FROM c WHERE len(f) = 4),
idx AS (
  SELECT bus_id, arg_max(line_name, line_no) AS line_name, arg_max(terminal_id, line_no) AS terminal_id
  FROM bus_info GROUP BY bus_id),
lk AS (SELECT terminal_id, max(line_name) AS line_name FROM idx GROUP BY terminal_id)
SELECT fx.seq, fx.day, substr(fx.row_key, 1, 10) AS terminal_id, fx.row_key, fx.gps_time, lk.line_name
FROM fx LEFT JOIN lk ON substr(fx.row_key, 1, 10) = lk.terminal_id
