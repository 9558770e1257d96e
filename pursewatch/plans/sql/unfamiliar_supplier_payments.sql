-- uses: purchases, supplier_groups
WITH days AS (
    SELECT department, supplier, date, count(*) AS transactions, sum(amount) AS net,
        lag(date) OVER (PARTITION BY department, supplier ORDER BY date) AS last_paid,
        min(date) OVER (PARTITION BY department) AS records_from
    FROM (
        SELECT department, group_name AS supplier, date, amount
        FROM purchases JOIN supplier_groups USING (supplier)
    )
    GROUP BY department, supplier, date
)
SELECT department, supplier, date, transactions, net::DOUBLE AS spend, last_paid,
    if(last_paid IS NULL, 'new', 'dormant') AS standing
FROM days JOIN payment_thresholds USING (department)
WHERE net > threshold AND date - coalesce(last_paid, records_from) > 365
