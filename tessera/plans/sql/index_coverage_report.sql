WITH c AS (
  SELECT seq, file_name AS day, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM gps_day_lines),
fx AS (SELECT seq, day, f[1] AS row_key FROM c WHERE len(f) = 4),
idx AS (
  SELECT DISTINCT fx.day, fx.row_key FROM fx JOIN bus_info b ON substr(fx.row_key, 1, 10) = b.terminal_id),
st AS (SELECT DISTINCT day, row_key FROM gps_cells WHERE qualifier = 'GPSSJ'),
j AS (
  SELECT coalesce(st.day, idx.day) AS day, st.row_key IS NOT NULL AS t, idx.row_key IS NOT NULL AS i
  FROM st FULL OUTER JOIN idx ON st.day = idx.day AND st.row_key = idx.row_key)
SELECT day,
       count(*) FILTER (WHERE t) AS stored_rows,
       count(*) FILTER (WHERE t AND i) AS indexed_rows,
       count(*) FILTER (WHERE t AND NOT i) AS unindexed_rows,
       count(*) FILTER (WHERE i AND NOT t) AS index_only_docs
FROM j GROUP BY day
