WITH laid_out AS (
    SELECT *, sum(pennies) OVER (PARTITION BY department ORDER BY date, payment_id) AS through,
        sum(pennies) OVER (PARTITION BY department) AS total
    FROM (SELECT *, (amount::DECIMAL(38, 2) * 100)::HUGEINT AS pennies FROM payments)
    WHERE amount > 0
), drawn AS (
    SELECT department, (2 * unnest(range(200)) + 1) * total // 400 AS penny
    FROM (SELECT DISTINCT department, total FROM laid_out)
)
SELECT payment_id, p.department, supplier, date, amount::DOUBLE AS amount, count(*)::INT AS hits,
    count(*) * total / 20000 AS represented_spend, pennies * 200 >= total AS certain
FROM laid_out p
JOIN drawn d ON d.department = p.department AND penny >= through - pennies AND penny < through
GROUP BY payment_id, p.department, supplier, date, amount, pennies, total
