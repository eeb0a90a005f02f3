WITH c AS (
  SELECT seq, file_name AS day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM gps_day_lines),
fx AS (SELECT seq, day, f[1] AS row_key, f[2] AS gps_time, f[3] AS lon, f[4] AS lat FROM c WHERE len(f) = 4),
tl AS (SELECT terminal_id, max(line_name) AS line_name FROM bus_info GROUP BY terminal_id)
SELECT fx.seq, fx.day, split_part(fx.row_key, ' ', 1) AS terminal_id, fx.row_key, fx.gps_time,
       coalesce(tl.line_name, 'NotFound') AS line_name
FROM fx LEFT JOIN tl ON split_part(fx.row_key, ' ', 1) = tl.terminal_id
