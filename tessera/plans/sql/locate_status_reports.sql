WITH s AS (SELECT seq, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM gps_day_lines),
v AS (
  SELECT seq, substr(f[1], 1, 10) AS terminal_id, f[2] AS t, f[3] AS lon, f[4] AS lat,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS fix_time
  FROM s WHERE len(f) = 4),
x AS (SELECT DISTINCT ON (terminal_id, fix_time) * FROM v WHERE fix_time IS NOT NULL ORDER BY terminal_id, fix_time, seq DESC)
SELECT r.report_id, r.terminal_id, x.t AS gps_time, x.lon, x.lat,
  (epoch_us(r.reported_at) - epoch_us(x.fix_time)) // 1000000 AS age_seconds
FROM status_reports r ASOF LEFT JOIN x ON r.terminal_id = x.terminal_id AND r.reported_at >= x.fix_time
