-- uses: parsed_lines
SELECT * EXCLUDE (reread, record_no, date_text, amount_text),
    string_split(path, '/')[-1] AS source_file, strftime(date, '%Y-%m') AS month
FROM parsed_lines
WHERE NOT reread AND date IS NOT NULL AND amount IS NOT NULL
