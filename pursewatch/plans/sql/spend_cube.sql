-- uses: classified
SELECT department, area AS expense_area, category, year, count(*) AS transactions,
    sum(amount)::DOUBLE AS spend, sum(least(amount, 0))::DOUBLE AS refunds,
    count(DISTINCT [supplier]) AS unique_suppliers
FROM (SELECT *, coalesce(expense_area, '') AS area, year(date)::INT AS year FROM classified)
GROUP BY CUBE (department, area, category, year)
HAVING count(*) > 0
