WITH c AS (
  SELECT day, row_key, family, qualifier, ts, value, seq, 0 AS late FROM gps_cells
  UNION ALL
  SELECT day, row_key, family, qualifier, ts, value, seq, 1 FROM late_cells),
r AS (
  SELECT *, (row_key >= '3201300000')::INT + (row_key >= '3201460912 12:00:00')::INT + (row_key >= '3201600000')::INT AS region
  FROM c),
v AS (
  SELECT *, max(late) OVER (PARTITION BY day, region) = 1 AS rewritten,
         row_number() OVER (PARTITION BY day, row_key, family, qualifier, ts ORDER BY late DESC, seq DESC) AS copy
  FROM r),
n AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC) AS version
  FROM v WHERE copy = 1)
SELECT day, region, row_key, family, qualifier, ts, value, rewritten FROM n WHERE version <= 3
