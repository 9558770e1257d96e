-- uses: classified, high, duplicates
WITH marked AS (
    SELECT *, payment_id IN (SELECT payment_id FROM high) AS is_high,
        EXISTS (FROM duplicates d
                WHERE d.department = c.department AND d.amount = c.amount
                    AND d.supplier IS NOT DISTINCT FROM c.supplier) AS is_repeated
    FROM classified c
)
SELECT department, category, count(*) AS transactions, sum(amount)::DOUBLE AS spend,
    count(*) FILTER (is_high) AS high_rows, count(*) FILTER (is_repeated) AS repeated_rows,
    count(*) FILTER (is_high OR is_repeated) AS flagged_rows,
    sum(if(is_high OR is_repeated, amount, 0))::DOUBLE AS flagged_spend,
    coalesce(flagged_spend / nullif(spend, 0) * 100, 0) AS flagged_spend_pct
FROM marked
GROUP BY department, category
