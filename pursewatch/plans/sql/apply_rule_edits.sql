-- uses: classified
WITH latest AS (
    SELECT * FROM rule_edits
    QUALIFY row_number() OVER (
        PARTITION BY department, expense_type ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT department, c.category AS old_category,
    if(edit_id IS NULL, c.category, coalesce(e.category, by_description, by_type, 'Uncategorised'))
        AS new_category,
    count(*) AS transactions, sum(amount)::DOUBLE AS spend
FROM classified c LEFT JOIN latest e USING (department, expense_type)
GROUP BY ALL
