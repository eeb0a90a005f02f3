WITH f AS (
  SELECT seq, substr(dir_name, 13) AS from_day, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM gps_raw_lines),
fixes AS (
  SELECT seq, from_day, substr(f[3], 1, 19) AS gps_time, f[2] || ' ' || substr(f[3], 12, 8) AS row_key, f[4] AS lon, f[5] AS lat
  FROM f WHERE len(f) >= 5 AND length(f[3]) >= 19),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(gps_time[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(gps_time[1:10] AS DATE) IS NOT NULL
    THEN replace(gps_time[1:10], '-', '') ELSE from_day END AS day
  FROM fixes WHERE row_key LIKE '3201%'),
lines AS (SELECT terminal_id, max(line_name) AS line_name FROM bus_info GROUP BY terminal_id)
SELECT day, row_key, gps_time, lon, lat, from_day, line_name
FROM dated LEFT JOIN lines ON substr(row_key, 1, 10) = terminal_id
QUALIFY row_number() OVER (PARTITION BY day, row_key ORDER BY seq DESC) = 1
