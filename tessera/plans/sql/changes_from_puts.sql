WITH idx AS (
  SELECT bus_id, arg_max(line_name, line_no) AS line_name, arg_max(terminal_id, line_no) AS terminal_id
  FROM bus_info GROUP BY bus_id),
lk AS (SELECT terminal_id, max(line_name) AS line_name FROM idx GROUP BY terminal_id),
m AS (SELECT DISTINCT ON (seq) * FROM cell_mutations ORDER BY seq),
pu AS (
  SELECT m.seq, replace(substr(m.value, 1, 10), '-', '') AS doc_type, m.row_key AS doc_id,
         substr(m.row_key, 1, 10) AS terminal_id, m.row_key, m.value AS gps_time, lk.line_name
  FROM m LEFT JOIN lk ON lk.terminal_id = substr(m.row_key, 1, 10)
  WHERE m.op = 'put' AND m.qualifier = 'GPSSJ' AND length(m.row_key) >= 10 AND length(m.value) >= 10)
SELECT seq, doc_type, doc_id, terminal_id, row_key, gps_time, line_name FROM pu
