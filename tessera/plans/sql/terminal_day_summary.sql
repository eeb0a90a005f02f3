WITH c AS (
  SELECT seq, file_name AS day, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM gps_day_lines),
fx AS (
  SELECT day, f[1] AS row_key, f[2] AS gps_time, substr(f[1], 1, 10) AS terminal_id,
         regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL AS valid
  FROM c WHERE len(f) = 4),
idx AS (
  SELECT bus_id, arg_max(line_name, line_no) AS line_name, arg_max(terminal_id, line_no) AS terminal_id
  FROM bus_info GROUP BY bus_id),
lk AS (SELECT terminal_id, max(line_name) AS line_name FROM idx GROUP BY terminal_id),
g AS (
  SELECT day, terminal_id, count(*) AS fixes, count(DISTINCT row_key) AS distinct_keys,
         min(gps_time) FILTER (WHERE valid) AS first_fix, max(gps_time) FILTER (WHERE valid) AS last_fix,
         count(*) FILTER (WHERE NOT valid) AS unparsable_times
  FROM fx GROUP BY day, terminal_id)
SELECT g.day, g.terminal_id, g.fixes, g.distinct_keys, g.first_fix, g.last_fix, g.unparsable_times, lk.line_name
FROM g LEFT JOIN lk ON lk.terminal_id = g.terminal_id
