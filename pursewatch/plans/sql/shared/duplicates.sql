SELECT 'duplicate_pattern' AS anomaly_type, if(count(*) >= 4, 'high', 'medium') AS severity,
    department, supplier,
    format('£{:,.0f} paid {} times within 7 days', amount::DOUBLE, count(*)) AS details,
    amount, count(*) AS count
FROM (
    SELECT *, date - lag(date) OVER (PARTITION BY department, supplier, amount ORDER BY date) AS gap
    FROM payments
)
GROUP BY department, supplier, amount
HAVING min(gap) <= 7
