SELECT terminal_id, max(line_name) AS line_name FROM bus_info GROUP BY terminal_id
