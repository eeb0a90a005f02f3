WITH c AS (
  SELECT seq, file_name AS day, line,
         CAST(len(string_split(regexp_replace(line, ',+$', ''), ',')) AS INTEGER) AS n_fields
  FROM gps_day_lines)
SELECT seq, day, line, n_fields FROM c WHERE n_fields <> 4
