-- uses: classified
WITH sales AS (
    SELECT category, department, supplier, sum(amount) AS gross,
        count(*) OVER (PARTITION BY category, department) AS suppliers
    FROM classified
    WHERE amount > 0 AND supplier <> ''
    GROUP BY category, department, supplier
)
SELECT category, a.department AS department_a, b.department AS department_b,
    count(*) AS shared_suppliers, sum(a.gross)::DOUBLE AS spend_a, sum(b.gross)::DOUBLE AS spend_b,
    count(*) / (a.suppliers + b.suppliers - count(*)) AS overlap
FROM sales a JOIN sales b USING (category, supplier)
WHERE a.department < b.department
GROUP BY category, a.department, b.department, a.suppliers, b.suppliers
