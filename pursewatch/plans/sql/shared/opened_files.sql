-- uses: file_texts, csv_records
WITH shapes AS (
    SELECT path, reread, max(len(cells)) AS widest,
        any_value(cells) FILTER (record_no = 0) AS header
    FROM csv_records
    GROUP BY ALL
), checked AS (
    SELECT f.path, f.reread, f.department, l AS layout, l.department IS NOT NULL AS known, widest,
        coalesce(s.header, []) AS names,
        list_distinct([department_header, entity_header, date_header, expense_type_header,
            expense_area_header, supplier_header, transaction_number_header, amount_header,
            description_header, postcode_header]) AS required
    FROM file_texts f
    LEFT JOIN shapes s USING (path, reread)
    LEFT JOIN department_layouts l ON l.department = f.department
)
SELECT *, list_sort([name FOR name IN required IF NOT list_contains(names, name)]) AS lacking,
    CASE WHEN NOT known THEN 'unknown_department'
         WHEN len(names) = 0 THEN 'empty'
         WHEN widest > len(names) THEN 'malformed'
         WHEN NOT list_has_all(names, required) THEN 'missing_headers'
         ELSE 'loaded' END AS status
FROM checked
