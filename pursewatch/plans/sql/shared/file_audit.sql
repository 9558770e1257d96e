-- uses: opened_files, parsed_lines
SELECT path, reread, f.department, status,
    count(amount) FILTER (date IS NOT NULL) AS kept,
    count(record_no) FILTER (date IS NULL OR amount IS NULL) AS dropped,
    coalesce(sum(amount) FILTER (date IS NOT NULL), 0)::DOUBLE AS spend
FROM opened_files f LEFT JOIN parsed_lines USING (path, reread)
GROUP BY ALL
