-- uses: purchases
WITH days AS (
    SELECT department, supplier, amount, date, count(*) AS n,
        date - lag(date) OVER (PARTITION BY department, supplier, amount ORDER BY date) AS gap
    FROM purchases
    GROUP BY department, supplier, amount, date
)
SELECT department, supplier, d.amount::DOUBLE AS amount,
    CASE WHEN bool_and(gap BETWEEN 6 AND 8) THEN 'weekly'
         WHEN bool_and(gap BETWEEN 26 AND 35) THEN 'monthly' END AS cadence,
    count(*) AS instalments, min(date) AS first_date, max(date) AS last_date,
    sum(n - 1)::BIGINT AS extra_rows, max(n) > 1 OR min(gap) <= 7 AS flagged_as_duplicate
FROM days d
GROUP BY department, supplier, d.amount
HAVING count(*) >= 3 AND cadence IS NOT NULL
