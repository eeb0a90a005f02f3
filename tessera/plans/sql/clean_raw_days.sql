WITH p AS (
  SELECT seq, substr(dir_name, 13) AS day, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM gps_raw_lines),
q AS (
  SELECT seq, day, line, f,
         CASE WHEN len(f) < 5 THEN 'too_few_fields'
              WHEN length(f[3]) < 19 THEN 'short_time' END AS reason
  FROM p),
fx AS (
  SELECT seq, day, line, f[2] AS terminal_id, substr(f[3], 1, 19) AS gps_time,
         f[4] AS lon, f[5] AS lat, f[2] || ' ' || substr(f[3], 12, 8) AS row_key
  FROM q WHERE reason IS NULL),
kept AS (
  SELECT *, CASE WHEN regexp_full_match(gps_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(gps_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
             THEN gps_time END AS valid_time
  FROM fx WHERE starts_with(row_key, '3201'))
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY row_key, valid_time NULLS LAST, seq) AS pos,
       row_key, gps_time, lon, lat, row_key || ',' || gps_time || ',' || lon || ',' || lat AS line
FROM kept
