SELECT c.seq, c.day, c.row_key, c.family, c.qualifier, c.ts, c.value, r.req_id
FROM gps_cells c, LATERAL (
  SELECT min(d.req_id) AS req_id FROM delete_requests d
  WHERE d.day = c.day AND d.row_key = c.row_key AND (d.family IS NULL OR d.family = c.family AND (
    d.qualifier IS NULL OR d.qualifier = c.qualifier AND (d.ts IS NULL OR d.ts = c.ts)))) r
WHERE r.req_id IS NOT NULL
