-- uses: parsed_lines
SELECT path, record_no, date_text, amount_text,
    CASE WHEN date IS NULL AND amount IS NULL THEN 'bad_date_and_amount'
         WHEN date IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason
FROM parsed_lines
WHERE NOT reread AND (date IS NULL OR amount IS NULL)
