-- uses: purchases
WITH days AS (
    SELECT *, date - lag(date) OVER series AS gap,
        lag(date) OVER series - lag(date, 2) OVER series AS last_gap,
        lead(date) OVER series - date AS next_gap
    FROM (SELECT DISTINCT department, supplier, amount, date FROM purchases)
    WINDOW series AS (PARTITION BY department, supplier, amount ORDER BY date)
), instalments AS (
    SELECT department, supplier, amount, date, true AS is_instalment
    FROM days
    WHERE gap BETWEEN 6 AND 8 AND (last_gap BETWEEN 6 AND 8 OR next_gap BETWEEN 6 AND 8)
        OR gap + last_gap = 7 AND last_gap < 6 AND next_gap BETWEEN 6 AND 8
), surplus AS (
    SELECT department, supplier, amount AS paid, min(previous) AS first_date,
        count(*) AS surplus_payments
    FROM (
        SELECT *, lag(date) OVER (PARTITION BY department, supplier, amount ORDER BY date) previous
        FROM purchases
    )
    LEFT JOIN instalments USING (department, supplier, amount, date)
    WHERE date = previous OR date - previous <= 7 AND is_instalment IS NULL
    GROUP BY department, supplier, amount
)
SELECT s.department, s.supplier, paid::DOUBLE AS amount, first_date, surplus_payments,
    count(payment_id) AS refunds, (paid * (surplus_payments - refunds))::DOUBLE AS outstanding
FROM surplus s
LEFT JOIN payments r ON r.department = s.department AND r.supplier = s.supplier
    AND r.amount = -paid AND r.date >= first_date
GROUP BY s.department, s.supplier, paid, first_date, surplus_payments
HAVING refunds < surplus_payments
