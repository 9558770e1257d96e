-- uses: classified, loaded_classified, winning_files
SELECT department, strftime(date, '%Y-%m') AS month, category,
    CASE WHEN bool_and(old) THEN 'deleted' WHEN NOT bool_or(old) THEN 'inserted'
         WHEN sum(if(old, 1, -1)) = 0 AND sum(if(old, amount, -amount)) = 0 THEN 'unchanged'
         ELSE 'updated' END AS action,
    count(*) FILTER (old) AS transactions_before, sum(if(old, amount, 0))::DOUBLE AS spend_before,
    count(*) FILTER (NOT old) AS transactions, sum(if(old, 0, amount))::DOUBLE AS spend
FROM (
    SELECT true AS old, * FROM classified
    UNION ALL BY NAME
    SELECT false AS old, * FROM classified ANTI JOIN winning_files USING (department, source_file)
    UNION ALL BY NAME
    SELECT false AS old, * FROM loaded_classified SEMI JOIN winning_files USING (path)
)
GROUP BY 1, 2, 3
