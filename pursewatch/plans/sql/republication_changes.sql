-- uses: both_ledgers
SELECT department, source_file, transaction_number, supplier, date,
    CASE WHEN bool_and(old) THEN 'withdrawn' WHEN bool_or(old) THEN 'restated'
         ELSE 'added' END AS change,
    count(*) FILTER (old) AS rows_before, count(*) FILTER (NOT old) AS rows_after,
    sum(if(old, amount, 0))::DOUBLE AS amount_before,
    sum(if(old, 0, amount))::DOUBLE AS amount_after
FROM both_ledgers SEMI JOIN payments USING (department, source_file)
GROUP BY department, source_file, transaction_number, supplier, date
HAVING rows_before <> rows_after OR sum(if(old, amount, -amount)) <> 0
