WITH idx AS (
  SELECT bus_id, arg_max(line_name, line_no) AS line_name, arg_max(terminal_id, line_no) AS terminal_id
  FROM bus_info GROUP BY bus_id),
lk AS (SELECT terminal_id, max(line_name) AS line_name FROM idx GROUP BY terminal_id)
SELECT bus_id, line_name, terminal_id FROM idx
