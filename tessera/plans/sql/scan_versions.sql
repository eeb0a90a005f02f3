WITH s AS (
  SELECT day, row_key, family, qualifier, ts, arg_max(value, seq) AS value
  FROM gps_cells GROUP BY day, row_key, family, qualifier, ts),
r AS (SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC) AS version FROM s)
SELECT day, row_key, family, qualifier, CAST(version AS INTEGER) AS version, ts, value FROM r WHERE version <= 3
