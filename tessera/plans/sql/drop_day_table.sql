SELECT seq, day, row_key, family, qualifier, ts, value FROM gps_cells WHERE day <> '20240511'
