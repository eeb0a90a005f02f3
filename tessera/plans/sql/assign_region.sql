WITH l AS (SELECT seq, file_name AS day, split_part(line, ',', 1) AS k FROM gps_day_lines)
SELECT seq, day, k AS row_key, (CAST(k >= '3201300000' AS INTEGER) + CAST(k >= '3201460912 12:00:00' AS INTEGER) + CAST(k >= '3201600000' AS INTEGER)) AS region FROM l
