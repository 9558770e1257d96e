WITH shares AS (
    SELECT department, supplier, sum(amount) AS spend, count(*) AS n,
        sum(sum(amount)) OVER (PARTITION BY department) AS all_spend,
        sum(count(*)) OVER (PARTITION BY department) AS all_n
    FROM payments
    GROUP BY department, supplier
)
SELECT 'supplier_concentration_spend' AS anomaly_type, 'high' AS severity, department, supplier,
    format('{:.1f}% of department total spend (>15.0% threshold)',
           spend::DOUBLE / all_spend::DOUBLE * 100) AS details,
    spend AS amount, n AS count
FROM shares
WHERE (all_spend > 0 AND spend * 100 > all_spend * 15)
    OR (all_spend < 0 AND spend * 100 < all_spend * 15)
UNION ALL
SELECT 'supplier_concentration_txn', 'medium', department, supplier,
    format('{:.1f}% of department transactions (>10.0% threshold)', n / all_n * 100), spend, n
FROM shares
WHERE n * 10 > all_n
