WITH c AS (
  SELECT seq, file_name AS day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM gps_day_lines),
fx AS (SELECT seq, day, f[1] AS row_key, f[2] AS gps_time, f[3] AS lon, f[4] AS lat FROM c WHERE len(f) = 4),
cl AS (
  SELECT seq, row_key, q.qualifier AS qualifier, q.value AS value
  FROM fx, (SELECT unnest([{'qualifier': 'GPSSJ', 'value': gps_time}, {'qualifier': 'JD', 'value': lon},
                           {'qualifier': 'WD', 'value': lat}]) AS q)
  WHERE day = '20240510'),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY seq DESC) AS rn FROM cl)
SELECT '20240510' AS day, row_key, 'GPSDATA' AS family, qualifier, value FROM r WHERE rn = 1
