-- uses: purchases
WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY department, supplier, amount ORDER BY date) AS gap
    FROM purchases
), bursts AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (
        PARTITION BY department, supplier, amount ORDER BY date) AS burst
    FROM gaps
)
SELECT first(payment_id ORDER BY date, payment_id) AS first_payment_id, department, supplier,
    b.amount::DOUBLE AS amount, min(date) AS first_date, max(date) AS last_date,
    count(*) AS transactions, count(DISTINCT nullif(transaction_number, '')) AS distinct_numbers,
    (sum(b.amount) - b.amount)::DOUBLE AS excess_amount
FROM bursts b
GROUP BY department, supplier, b.amount, burst
HAVING count(*) >= 2
