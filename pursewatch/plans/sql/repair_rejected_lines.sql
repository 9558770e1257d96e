-- uses: parsed_lines
WITH readings AS (
    SELECT path, record_no, date AS strict_date, amount AS strict_amount,
        CASE WHEN date_text ~ '\d{4}-\d\d-\d\d' THEN try_strptime(date_text, '%Y-%m-%d') END AS iso,
        CASE WHEN date_text ~ '\d\d?-[A-Za-z]{3}-\d\d'
             THEN try_strptime(date_text[:-3] || '20' || date_text[-2:], '%d-%b-%Y') END AS named,
        CASE WHEN date_text ~ '\d\d?/\d\d?/\d{4}'
             THEN try_strptime(date_text, '%m/%d/%Y') END AS swapped,
        CASE WHEN date_text ~ '\d{5}' THEN DATE '1899-12-30' + date_text::INT END AS serial,
        regexp_extract(trim(amount_text), '^\((.*)\)$', 1) AS bracketed,
        regexp_extract(trim(amount_text), '^(.*)CR$', 1) AS marked,
        trim(translate(bracketed || marked, '£,"', '')) AS figure,
        CASE WHEN figure ~ '\d+\.?\d*|\.\d+' THEN -try_cast(figure AS DECIMAL(18, 2)) END AS credit
    FROM parsed_lines
    WHERE NOT reread AND (date IS NULL OR amount IS NULL)
)
SELECT path, record_no, coalesce(strict_date, iso, named, swapped, serial)::DATE AS date,
    coalesce(strict_amount, credit)::DOUBLE AS amount,
    CASE WHEN strict_date IS NOT NULL THEN 'standard' WHEN iso IS NOT NULL THEN 'iso'
         WHEN named IS NOT NULL THEN 'month_name' WHEN swapped IS NOT NULL THEN 'month_first'
         ELSE 'serial' END AS date_notation,
    CASE WHEN strict_amount IS NULL THEN 'credit' ELSE 'standard' END AS amount_notation
FROM readings
WHERE date IS NOT NULL AND amount IS NOT NULL
