WITH s AS (SELECT seq, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM gps_day_lines),
v AS (
  SELECT seq, substr(f[1], 1, 10) AS terminal_id, f[2] AS t, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS fix_time,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN f[3]::DOUBLE END AS lon,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') THEN f[4]::DOUBLE END AS lat
  FROM s WHERE len(f) = 4 AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
x AS (
  SELECT DISTINCT ON (terminal_id, fix_time) * FROM v
  WHERE fix_time IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 ORDER BY terminal_id, fix_time, seq DESC),
l AS (
  SELECT *, coalesce(fix_time - lag(fix_time) OVER w > INTERVAL 30 MINUTE, true) AS starts,
    2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lag(lat) OVER w) / 2) ** 2
      + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * sin(radians(lon - lag(lon) OVER w) / 2) ** 2))) AS km
  FROM x WINDOW w AS (PARTITION BY terminal_id ORDER BY fix_time)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY terminal_id ORDER BY fix_time) AS trip_no FROM l)
SELECT terminal_id, trip_no, min(t) AS start_time, max(t) AS end_time, count(*) AS fixes,
  sum(CASE WHEN starts THEN 0 ELSE km END) AS distance_km
FROM n GROUP BY terminal_id, trip_no
