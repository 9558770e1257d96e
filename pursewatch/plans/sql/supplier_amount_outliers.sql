-- uses: purchases, high
WITH quartiles AS (
    SELECT department, supplier,
        list(amount ORDER BY amount)[floor((count(*) - 1) * 0.25 + 1.5)::BIGINT] AS low,
        list(amount ORDER BY amount)[floor((count(*) - 1) * 0.75 + 1.5)::BIGINT]::DECIMAL(28, 2)
            AS upper
    FROM purchases
    GROUP BY department, supplier
    HAVING count(*) >= 10
)
SELECT payment_id, p.amount::DOUBLE AS amount, low::DOUBLE AS quartile_25,
    upper::DOUBLE AS quartile_75, (upper + 3 * (upper - low))::DOUBLE AS fence,
    payment_id IN (SELECT payment_id FROM high) AS already_high
FROM purchases p JOIN quartiles USING (department, supplier)
WHERE p.amount > upper + 3 * (upper - low)
