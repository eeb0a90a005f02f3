WITH pb AS (
  SELECT * FROM put_batches
  WHERE NOT coalesce(list_bool_or(list_transform(cells, lambda c: c IS NOT NULL AND c.family IS NOT NULL
                                                   AND c.family NOT IN ('GPSDATA', 'STATUS', 'NOTE'))), false)),
el AS (SELECT put_id, day, row_key, unnest(cells) AS c, generate_subscripts(cells, 1) AS pos FROM pb),
nw AS (
  SELECT day, row_key, c.family AS family, c.qualifier AS qualifier, c.value AS value, c.ts AS ets, put_id, pos FROM el
  WHERE c IS NOT NULL AND c.family IS NOT NULL AND c.qualifier IS NOT NULL AND c.value IS NOT NULL),
b AS (
  SELECT day, row_key, family, qualifier, value,
         row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY put_id DESC, pos DESC) AS rn
  FROM nw),
v AS (
  SELECT *, row_number() OVER (PARTITION BY day, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM gps_cells)
SELECT day, row_key, family, qualifier, value FROM b WHERE rn = 1
UNION ALL
SELECT day, row_key, family, qualifier, value FROM v WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.day = v.day AND b.row_key = v.row_key AND b.family = v.family AND b.qualifier = v.qualifier)
