WITH m AS (SELECT DISTINCT ON (seq) * FROM cell_mutations ORDER BY seq),
c AS (
  SELECT day, row_key, family, qualifier, ts, value, seq FROM gps_cells
  UNION ALL
  SELECT table_name, row_key, family, qualifier, ts, value, seq FROM m
  WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL),
d AS (SELECT * FROM m WHERE op IN ('delete_row', 'delete_family', 'delete_column', 'delete_version')),
alive AS (
  SELECT c.* FROM c WHERE NOT EXISTS (
    SELECT 1 FROM d WHERE d.table_name = c.day AND d.row_key = c.row_key AND d.seq > c.seq AND (
      d.op = 'delete_row'
      OR (d.op = 'delete_family' AND d.family = c.family)
      OR (d.op = 'delete_column' AND d.family = c.family AND d.qualifier = c.qualifier)
      OR (d.op = 'delete_version' AND d.family = c.family AND d.qualifier = c.qualifier AND d.ts = c.ts)))),
r AS (SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn FROM alive)
SELECT day, row_key, family, qualifier, value, ts FROM r WHERE rn = 1
