-- uses: opened_files
SELECT path, department, len(lacking) = 0 AS accepted,
    coalesce(array_to_string(lacking, '|'), '') AS missing,
    len([name FOR name IN names IF NOT list_contains(required, name)])::INT AS extra_columns
FROM opened_files
WHERE known AND NOT reread
