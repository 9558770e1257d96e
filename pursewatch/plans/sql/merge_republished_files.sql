-- uses: both_ledgers, winning_files
WITH files AS (
    SELECT department, source_file, count(*) FILTER (old) AS before,
        count(*) FILTER (NOT old) AS after, sum(amount) FILTER (NOT old) AS spend
    FROM both_ledgers
    GROUP BY ALL
)
SELECT department, source_file,
    CASE WHEN path IS NULL THEN 'kept' WHEN before > 0 THEN 'replaced' ELSE 'added' END AS action,
    coalesce(before, 0) AS rows_before, coalesce(after, 0) AS rows_after,
    coalesce(spend, 0)::DOUBLE AS spend_after
FROM files FULL JOIN winning_files USING (department, source_file)
