WITH types AS (
    SELECT department, expense_type, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY department) AS all_n
    FROM payments
    GROUP BY department, expense_type
)
SELECT department, (row_number() OVER commonest)::INT AS rank, expense_type, n AS transactions,
    n / all_n * 100 AS pct, sum(n) OVER commonest / all_n * 100 AS cumulative_pct,
    count(*) OVER (PARTITION BY department) AS distinct_types, category AS rule_category
FROM types LEFT JOIN expense_type_rules USING (department, expense_type)
WHERE expense_type <> ''
WINDOW commonest AS (PARTITION BY department ORDER BY n DESC, expense_type)
QUALIFY rank <= 20
