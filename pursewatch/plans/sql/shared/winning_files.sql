-- uses: csv_files, opened_files
SELECT path, c.department, source_file
FROM csv_files c JOIN opened_files USING (path)
WHERE status = 'loaded' AND NOT reread
QUALIFY row_number() OVER (
    PARTITION BY c.department, source_file ORDER BY delivered_at DESC, path DESC) = 1
