WITH l AS (
  SELECT day, row_key, qualifier, arg_max(value, (ts, seq)) AS value FROM gps_cells
  WHERE family = 'GPSDATA' GROUP BY day, row_key, qualifier),
f AS (
  SELECT day, row_key, left(row_key, 10) AS terminal_id, max(value) FILTER (qualifier = 'GPSSJ') AS gps_time,
    max(value) FILTER (qualifier = 'JD') AS lon, max(value) FILTER (qualifier = 'WD') AS lat
  FROM l GROUP BY day, row_key),
b AS (SELECT DISTINCT ON (bus_id) * FROM bus_info ORDER BY bus_id, line_no DESC),
t AS (SELECT terminal_id, max(line_name) AS line_name FROM b GROUP BY terminal_id)
SELECT day, line_name, terminal_id,
  row_number() OVER (PARTITION BY day, terminal_id ORDER BY gps_time, row_key) AS point_no,
  row_key, gps_time, lon, lat
FROM f JOIN t USING (terminal_id) WHERE gps_time IS NOT NULL
