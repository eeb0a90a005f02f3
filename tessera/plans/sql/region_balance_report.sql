WITH k AS (SELECT file_name AS day, split_part(line, ',', 1) AS key FROM gps_day_lines),
d AS (SELECT DISTINCT day, key FROM k),
m AS (SELECT day, count(*) AS distinct_keys FROM d GROUP BY day),
rk AS (SELECT day, key, row_number() OVER (PARTITION BY day ORDER BY key) - 1 AS rnk FROM d),
b AS (
  SELECT rk.day, floor(rk.rnk * 8 / m.distinct_keys) AS bucket, min(rk.key) AS key
  FROM rk JOIN m USING (day) GROUP BY rk.day, bucket),
sp AS (SELECT day, key AS split FROM b WHERE bucket > 0),
r AS (
  SELECT k.day, k.key,
         CAST((SELECT count(*) FROM sp WHERE sp.day = k.day AND sp.split <= k.key) AS INTEGER) AS region
  FROM k)
SELECT day, region, min(key) AS first_key, count(DISTINCT key) AS distinct_keys, count(*) AS lines
FROM r GROUP BY day, region
