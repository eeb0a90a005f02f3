WITH k AS (SELECT file_name AS day, split_part(line, ',', 1) AS key FROM gps_day_lines),
s AS (
  SELECT day, count(*) AS line_count, count(DISTINCT key) AS distinct_keys,
         CAST(greatest(1, floor(count(*) * 128 / 268435456)) AS INTEGER) AS regions
  FROM k GROUP BY day),
rk AS (SELECT day, key, row_number() OVER (PARTITION BY day ORDER BY key) - 1 AS rnk FROM (SELECT DISTINCT day, key FROM k)),
b AS (
  SELECT rk.day, floor(rk.rnk * s.regions / s.distinct_keys) AS bucket, min(rk.key) AS key
  FROM rk JOIN s USING (day) GROUP BY rk.day, bucket),
sp AS (SELECT day, list(key ORDER BY key) AS split_keys FROM b WHERE bucket > 0 GROUP BY day)
SELECT s.day, s.line_count, s.distinct_keys, s.regions, coalesce(sp.split_keys, []::VARCHAR[]) AS split_keys
FROM s LEFT JOIN sp USING (day)
