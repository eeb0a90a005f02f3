WITH m AS (SELECT DISTINCT ON (seq) * FROM cell_mutations ORDER BY seq)
SELECT seq, table_name AS doc_type, row_key AS doc_id, op FROM m
WHERE op IN ('delete_row', 'delete_family', 'delete_column', 'delete_version')
