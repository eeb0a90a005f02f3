WITH idx AS (
  SELECT bus_id, arg_max(line_name, line_no) AS line_name, arg_max(terminal_id, line_no) AS terminal_id
  FROM bus_info GROUP BY bus_id),
lk AS (SELECT terminal_id, max(line_name) AS line_name FROM idx GROUP BY terminal_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM status_reports)
SELECT r.terminal_id, r.report_id, r.reported_at, r.speed, r.heading, r.odometer, r.passengers, r.fuel,
       r.door_open, lk.line_name
FROM r LEFT JOIN lk ON lk.terminal_id = r.terminal_id WHERE rn = 1
