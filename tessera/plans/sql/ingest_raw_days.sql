WITH p AS (
  SELECT seq, substr(dir_name, 13) AS day, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM gps_raw_lines),
fx AS (
  SELECT seq, day, substr(f[3], 1, 19) AS gps_time, f[4] AS lon, f[5] AS lat, f[2] || ' ' || substr(f[3], 12, 8) AS row_key
  FROM p WHERE len(f) >= 5 AND length(f[3]) >= 19),
kept AS (
  SELECT *, CASE WHEN regexp_full_match(gps_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(gps_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
             THEN gps_time END AS valid_time
  FROM fx WHERE starts_with(row_key, '3201')),
last AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key
                               ORDER BY (valid_time IS NULL) DESC, valid_time DESC, seq DESC) AS rn
  FROM kept),
b AS (SELECT terminal_id, max(line_name) AS line_name FROM bus_info GROUP BY terminal_id)
SELECT day, row_key, gps_time, lon, lat, line_name
FROM last LEFT JOIN b ON substr(row_key, 1, 10) = b.terminal_id WHERE rn = 1
