WITH unruled AS (
    SELECT department, regexp_replace(lower(expense_type), '[^\pL\p{Nd}]', '', 'g') AS outline
    FROM payments ANTI JOIN expense_type_rules USING (department, expense_type)
)
SELECT r.department, r.expense_type, category, count(payment_id) AS transactions,
    coalesce(sum(amount), 0)::DOUBLE AS spend,
    (SELECT count(*) FROM unruled u
     WHERE u.department = r.department
        AND outline = regexp_replace(lower(r.expense_type), '[^\pL\p{Nd}]', '', 'g')) AS near_misses
FROM expense_type_rules r LEFT JOIN payments USING (department, expense_type)
GROUP BY r.department, r.expense_type, category
