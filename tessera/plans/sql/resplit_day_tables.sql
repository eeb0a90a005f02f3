WITH cells AS (SELECT * FROM gps_cells UNION ALL SELECT * FROM late_cells),
keys AS (
  SELECT day, row_key, count(*) AS cells,
    sum(strlen(row_key) + strlen(family) + strlen(qualifier) + strlen(value) + 8)::BIGINT AS bytes
  FROM cells GROUP BY ALL),
shares AS (
  SELECT *, ((sum(bytes) OVER (PARTITION BY day ORDER BY row_key) - bytes) * 8) // sum(bytes) OVER (PARTITION BY day) AS share FROM keys),
regions AS (
  SELECT day, share, min(row_key) AS first_key, count(*) AS row_keys, sum(cells)::BIGINT AS cells, sum(bytes)::BIGINT AS bytes
  FROM shares GROUP BY day, share)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY share) - 1)::INT AS region, first_key, row_keys, cells, bytes FROM regions
