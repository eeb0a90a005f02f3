WITH put AS (SELECT put_id, day, row_key, unnest(cells) AS c, generate_subscripts(cells, 1) AS pos FROM put_batches),
log AS (
  SELECT DISTINCT * FROM cell_mutations UNION ALL
  SELECT seq, day, 'put', row_key, family, qualifier, ts, value FROM gps_cells),
written AS (
  SELECT day, row_key, c.family AS family, c.qualifier AS qualifier, coalesce(c.ts, 9e18::BIGINT) AS ts, c.value AS value, 1 AS step, put_id AS a, pos AS b FROM put
  UNION ALL SELECT table_name, row_key, family, qualifier, ts, value, 2, seq, 0 FROM log WHERE op = 'put'
  UNION ALL SELECT day, row_key, family, qualifier, ts, value, 3, seq, 0 FROM late_cells),
versions AS (
  SELECT * FROM written WHERE family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, row_key, family, qualifier, ts ORDER BY step DESC, a DESC, b DESC) = 1),
deletes AS (SELECT *, table_name AS day FROM log WHERE op LIKE 'delete_%'),
gone AS (
  SELECT v.* FROM versions v JOIN deletes d ON v.day = d.day AND v.row_key = d.row_key AND (v.step = 1 OR v.step = 2 AND v.a < d.seq)
  WHERE d.op = 'delete_row' OR d.family = v.family AND (d.op = 'delete_family'
    OR d.qualifier = v.qualifier AND (d.op = 'delete_column' OR d.op = 'delete_version' AND d.ts = v.ts))),
kept AS (SELECT * FROM versions EXCEPT SELECT * FROM gone)
SELECT day, row_key, family, qualifier, arg_max(value, ts) AS value FROM kept GROUP BY ALL
