-- uses: winning_files, parsed_lines, verdicts
WITH earlier AS (
    SELECT payment_id, amount, path,
        [path, coalesce(transaction_number, ''), coalesce(supplier, ''), date::TEXT] AS deal,
        row_number() OVER (PARTITION BY deal, amount ORDER BY payment_id) AS nth
    FROM payments JOIN winning_files USING (department, source_file)
), later AS (
    SELECT record_no, amount, [path, transaction_number, supplier, date::TEXT] AS deal,
        row_number() OVER (PARTITION BY deal, amount ORDER BY record_no) AS nth
    FROM parsed_lines SEMI JOIN winning_files USING (path)
    WHERE NOT reread AND date IS NOT NULL AND amount IS NOT NULL
), earlier_left AS (
    SELECT *, row_number() OVER (PARTITION BY deal ORDER BY payment_id) AS turn
    FROM earlier ANTI JOIN later USING (deal, amount, nth)
), later_left AS (
    SELECT *, row_number() OVER (PARTITION BY deal ORDER BY record_no) AS turn
    FROM later ANTI JOIN earlier USING (deal, amount, nth)
), fates AS (
    SELECT payment_id, 'carried' AS outcome, path, record_no, amount AS was, amount AS becomes
    FROM earlier JOIN later USING (deal, amount, nth)
    UNION ALL
    SELECT payment_id, if(record_no IS NULL, 'orphaned', 'restated'), path, record_no, e.amount,
        l.amount
    FROM earlier_left e LEFT JOIN later_left l USING (deal, turn)
)
SELECT payment_id, label, outcome, path, record_no, was::DOUBLE AS old_amount,
    becomes::DOUBLE AS new_amount
FROM fates JOIN verdicts USING (payment_id)
