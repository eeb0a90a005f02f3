WITH log AS (SELECT DISTINCT * FROM cell_mutations),
writes AS (
  SELECT seq, replace(value[1:10], '-', '') AS doc_type, row_key AS doc_id, value AS gps_time FROM log
  WHERE op = 'put' AND qualifier = 'GPSSJ' AND length(row_key) >= 10 AND length(value) >= 10
  UNION ALL SELECT seq, table_name, row_key, NULL FROM log WHERE op LIKE 'delete\_%' ESCAPE '\'),
before AS (
  SELECT *, lag(gps_time) OVER w AS old_time, count(*) FILTER (gps_time IS NULL) OVER w AS life
  FROM writes WINDOW w AS (PARTITION BY doc_type, doc_id ORDER BY seq)),
counted AS (
  SELECT *, count(gps_time) OVER (PARTITION BY doc_type, doc_id, life - (gps_time IS NULL)::INT ORDER BY seq) AS revision FROM before)
SELECT seq, doc_type, doc_id,
  CASE WHEN gps_time IS NULL THEN 'removed' WHEN old_time IS NULL THEN 'added' ELSE 'updated' END AS change, gps_time, old_time, revision
FROM counted WHERE gps_time IS NOT NULL OR old_time IS NOT NULL
