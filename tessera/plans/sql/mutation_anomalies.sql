WITH g AS (
  SELECT seq, count(*) AS copies, any_value(table_name) AS table_name, any_value(op) AS op,
         any_value(row_key) AS row_key, any_value(family) AS family, any_value(qualifier) AS qualifier,
         any_value(value) AS value
  FROM cell_mutations GROUP BY seq),
r AS (
  SELECT seq, table_name, op, row_key,
         list_sort(list_filter([
           CASE WHEN copies > 1 THEN 'replayed' END,
           CASE WHEN length(row_key) < 10 THEN 'short_key' END,
           CASE WHEN op = 'put' AND qualifier = 'GPSSJ' AND length(value) < 10 THEN 'short_time' END,
           CASE WHEN op = 'put' AND qualifier = 'GPSSJ' AND length(value) >= 10
                     AND replace(substr(value, 1, 10), '-', '') <> table_name THEN 'other_day' END,
           CASE WHEN op = 'put' AND qualifier = 'GPSSJ' AND family IS DISTINCT FROM 'GPSDATA' THEN 'other_family' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM g)
SELECT seq, table_name, op, row_key, reasons FROM r WHERE len(reasons) > 0
