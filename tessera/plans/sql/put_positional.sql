WITH l AS (SELECT seq, file_name AS day, string_split(line, ',') AS f FROM gps_day_lines),
e AS (
  SELECT seq, day, f[1] AS row_key, unnest(list_slice(f, 2, len(f))) AS value,
         generate_subscripts(list_slice(f, 2, len(f)), 1) AS i
  FROM l),
c AS (
  SELECT seq, day, row_key, ['GPSSJ', 'JD', 'WD'][i] AS qualifier, value,
         row_number() OVER (PARTITION BY day, row_key, ['GPSSJ', 'JD', 'WD'][i] ORDER BY seq DESC) AS rn
  FROM e WHERE i <= 3 AND value IS NOT NULL)
SELECT day, row_key, 'GPSDATA' AS family, qualifier, value FROM c WHERE rn = 1
