-- uses: opened_files, csv_records
WITH bound AS (
    SELECT path, reread, record_no, f.department,
        coalesce(cells[list_position(names, layout.entity_header)], '') AS entity,
        coalesce(cells[list_position(names, layout.expense_area_header)], '') AS expense_area,
        coalesce(cells[list_position(names, layout.transaction_number_header)], '') AS number,
        coalesce(cells[list_position(names, layout.postcode_header)], '') AS postcode,
        coalesce(cells[list_position(names, layout.date_header)], '') AS date_text,
        coalesce(cells[list_position(names, layout.amount_header)], '') AS amount_text,
        [regexp_replace(coalesce(cells[list_position(names, name)], ''),
                        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
         FOR name IN [layout.expense_type_header, layout.supplier_header,
                      coalesce(layout.description_header, layout.expense_type_header)]] AS stripped
    FROM opened_files f JOIN csv_records USING (path, reread)
    WHERE status = 'loaded' AND record_no > 0
), bare AS (
    SELECT *, regexp_replace(translate(amount_text, '£,"', ''), '^ +| +$', '', 'g') AS figure
    FROM bound
)
SELECT path, reread, record_no, date_text, amount_text, department, entity, expense_area,
    number AS transaction_number,
    CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') AND date_text NOT LIKE '%/0000'
         THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS date,
    CASE WHEN regexp_full_match(figure, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(figure AS DECIMAL(18, 2)) END AS amount,
    regexp_replace(stripped[1], '#', '') AS expense_type,
    upper(replace(stripped[2], 'ß', 'SS')) AS supplier,
    regexp_replace(stripped[3], '#', '') AS description,
    postcode
FROM bare
