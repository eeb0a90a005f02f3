WITH e AS (
  SELECT put_id, day, row_key, cells, unnest(range(1, len(cells) + 1)) AS pos FROM put_batches
  WHERE len(list_filter(cells, lambda x: x.family NOT IN ('GPSDATA', 'STATUS', 'NOTE'))) = 0),
p AS (
  SELECT day, row_key, cells[pos].family AS family, cells[pos].qualifier AS qualifier,
    coalesce(cells[pos].ts, 9000000000000000000) AS ts, cells[pos].value AS value, 1 AS late, put_id AS a, pos AS b
  FROM e),
v AS (
  SELECT day, row_key, family, qualifier, ts, value, 0 AS late, seq AS a, 0 AS b FROM gps_cells
  UNION ALL
  SELECT * FROM p WHERE family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL),
alive AS (
  SELECT * FROM v WHERE NOT EXISTS (
    SELECT 1 FROM delete_requests d WHERE d.day = v.day AND d.row_key = v.row_key AND (
      d.family IS NULL
      OR (d.qualifier IS NULL AND d.family = v.family)
      OR (d.ts IS NULL AND d.family = v.family AND d.qualifier = v.qualifier)
      OR (d.family = v.family AND d.qualifier = v.qualifier AND d.ts = v.ts)))),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC, late DESC, a DESC, b DESC) AS rn
  FROM alive)
SELECT day, row_key, family, qualifier, value FROM r WHERE rn = 1
