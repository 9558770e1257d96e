SELECT department, loaded_at::DATE - days_in::INT AS period_start, count(*) AS transactions,
    count(*) FILTER (supplier IS NULL OR supplier = '') AS missing_suppliers,
    count(*) FILTER (expense_type IS NULL OR expense_type = '') AS missing_expense_types,
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER (amount = 0) AS zero_amounts,
    count(*) FILTER (description IS NULL OR length(description) < 10) AS poor_descriptions
FROM (SELECT *, unnest(range(7)) AS days_in FROM payments)
GROUP BY 1, 2
