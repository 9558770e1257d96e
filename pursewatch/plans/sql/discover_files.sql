-- uses: csv_files
SELECT path, f.department, source_file, l.department IS NOT NULL AS known,
    octet_length(content) AS size_bytes
FROM csv_files f LEFT JOIN department_layouts l ON l.department = f.department
