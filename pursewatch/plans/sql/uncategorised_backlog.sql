-- uses: classified
WITH texts AS (
    SELECT department, coalesce(expense_type, '') AS expense_type, description,
        count(*) AS n, sum(amount) AS net
    FROM classified
    WHERE tier = 3
    GROUP BY 1, 2, 3
), types AS (
    SELECT department, expense_type, sum(n)::BIGINT AS transactions, sum(net)::DOUBLE AS spend,
        first(description ORDER BY n DESC, description) FILTER (description <> '')
            AS common_description
    FROM texts
    GROUP BY department, expense_type
)
SELECT *, row_number() OVER backlog AS rank,
    ((SELECT count(*) FROM classified WHERE tier < 3) + sum(transactions) OVER backlog)
        / (SELECT count(*) FROM payments) * 100 AS coverage_after_pct
FROM types
WINDOW backlog AS (ORDER BY transactions DESC, department, expense_type)
