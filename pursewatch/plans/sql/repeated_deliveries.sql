-- uses: csv_files, file_audit
SELECT path, f.department, first(path) OVER copies AS original_path,
    source_file = first(source_file) OVER copies AS same_name, kept AS transactions, spend
FROM csv_files f JOIN file_audit USING (path)
WHERE status = 'loaded' AND NOT reread
WINDOW copies AS (PARTITION BY f.department, content ORDER BY delivered_at, path)
QUALIFY path <> original_path
