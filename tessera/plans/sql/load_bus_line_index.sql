SELECT line_id, arg_max(line_name, line_no) AS line_name, arg_max(route_up, line_no) AS route_up,
       arg_max(route_down, line_no) AS route_down
FROM bus_line GROUP BY line_id
