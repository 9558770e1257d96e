-- uses: parsed_lines
WITH kept AS (
    SELECT * FROM parsed_lines WHERE NOT reread AND date IS NOT NULL AND amount IS NOT NULL
), main_months AS (
    SELECT path, strftime(date, '%Y-%m') AS file_month
    FROM kept
    GROUP BY path, file_month
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY path)
)
SELECT path, record_no, supplier, amount::DOUBLE AS amount, date,
    try_cast(strftime(date, '%Y-%d-%m') AS DATE) AS likely_date
FROM kept JOIN main_months USING (path)
WHERE strftime(date, '%Y-%m') <> file_month AND strftime(date, '%Y-%d') = file_month
