WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM gps_cells),
l AS (SELECT * FROM v WHERE rn = 1)
SELECT day, row_key,
       CAST(row_number() OVER (PARTITION BY day, row_key ORDER BY family, qualifier, ts DESC) AS INTEGER) AS cell_pos,
       family, qualifier, ts, value
FROM l
