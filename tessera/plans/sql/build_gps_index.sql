WITH c AS (
  SELECT seq, file_name AS day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM gps_day_lines),
fx AS (SELECT seq, day, f[1] AS row_key, f[2] AS gps_time, f[3] AS lon, f[4] AS lat FROM c WHERE len(f) = 4),
j AS (
  SELECT fx.day AS doc_type, fx.row_key AS doc_id, substr(fx.row_key, 1, 10) AS terminal_id, fx.row_key,
         fx.gps_time, b.line_name,
         row_number() OVER (PARTITION BY fx.day, fx.row_key ORDER BY fx.seq DESC, b.line_name DESC) AS rn
  FROM fx JOIN bus_info b ON substr(fx.row_key, 1, 10) = b.terminal_id)
SELECT doc_type, doc_id, terminal_id, row_key, gps_time, line_name FROM j WHERE rn = 1
