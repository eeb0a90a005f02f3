WITH s AS (
  SELECT day, row_key, family, qualifier, ts, arg_max(value, seq) AS value, max(seq) AS seq
  FROM gps_cells GROUP BY day, row_key, family, qualifier, ts),
r AS (SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC) AS rn FROM s)
SELECT seq, day, row_key, family, qualifier, ts, value FROM r WHERE rn <= 3
