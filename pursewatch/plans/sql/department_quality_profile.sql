SELECT department, (row_number() OVER (ORDER BY count(*) DESC, department))::INT AS rank,
    count(*) AS transactions, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT [supplier]) AS unique_suppliers,
    count(*) FILTER (supplier IS NULL) AS null_suppliers,
    count(*) FILTER (supplier = '') AS empty_suppliers,
    count(*) FILTER (expense_type IS NULL) AS null_expense_types,
    count(*) FILTER (expense_type = '') AS empty_expense_types,
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER (amount = 0) AS zero_amounts,
    count(*) FILTER (length(description) >= 10) / count(*) * 100 AS useful_description_pct
FROM payments
GROUP BY department
