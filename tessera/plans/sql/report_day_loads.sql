WITH f AS (SELECT file_name AS day, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM gps_day_lines),
dim AS (SELECT terminal_id, count(*) AS n FROM bus_info GROUP BY terminal_id),
rows AS (
  SELECT day, len(f) = 4 AS ok, f[1] AS row_key, CASE WHEN len(f) = 4 THEN n END AS n
  FROM f LEFT JOIN dim ON substr(f[1], 1, 10) = terminal_id)
SELECT day, day BETWEEN '20240506' AND '20240512' AS has_table, count(*) AS lines, count(*) FILTER (NOT ok) AS malformed,
  CASE WHEN day BETWEEN '20240506' AND '20240512' THEN 3 * count(*) FILTER (ok) ELSE 0 END AS cells,
  coalesce(sum(n), 0)::BIGINT AS joined_rows, count(*) FILTER (ok AND n IS NULL) AS unmatched,
  count(DISTINCT row_key) FILTER (n IS NOT NULL) AS documents
FROM rows GROUP BY day
