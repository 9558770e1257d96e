-- uses: csv_files, opened_files, csv_records
WITH file_columns AS (
    SELECT path, o.department, delivered_at, names, required,
        unnest(list_distinct(names)) AS header
    FROM opened_files o JOIN csv_files USING (path)
    WHERE NOT reread
), file_cells AS (
    SELECT c.*, record_no, coalesce(cells[list_position(names, header)], '') AS cell
    FROM file_columns c
    LEFT JOIN (FROM csv_records WHERE record_no > 0 AND NOT reread) r ON r.path = c.path
)
SELECT department, header, bool_or(list_contains(required, header)) AS mapped,
    count(DISTINCT path) AS files,
    min(delivered_at)::DATE AS first_seen, max(delivered_at)::DATE AS last_seen,
    count(record_no) AS cells, count(record_no) FILTER (cell = '') AS blank_cells,
    count(*) FILTER (contains(cell, chr(65533))) AS damaged_cells,
    max(length(cell))::INT AS max_length
FROM file_cells
GROUP BY department, header
