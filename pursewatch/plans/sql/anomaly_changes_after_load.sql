-- uses: both_ledgers
WITH shares AS (
    SELECT old, department, supplier, sum(amount) AS spend, count(*) AS n,
        sum(sum(amount)) OVER (PARTITION BY old, department) AS all_spend,
        sum(count(*)) OVER (PARTITION BY old, department) AS all_n
    FROM both_ledgers
    GROUP BY old, department, supplier
), gaps AS (
    SELECT *,
        date - lag(date) OVER (PARTITION BY old, department, supplier, amount ORDER BY date) AS gap
    FROM both_ledgers
), findings AS (
    SELECT old, 'high_payment' AS anomaly_type, department, supplier, amount,
        count(*) AS n, 'high' AS severity
    FROM both_ledgers JOIN payment_thresholds USING (department)
    WHERE amount > threshold
    GROUP BY old, department, supplier, amount
    UNION ALL
    SELECT old, 'duplicate_pattern', department, supplier, amount,
        count(*), if(count(*) >= 4, 'high', 'medium')
    FROM gaps
    GROUP BY old, department, supplier, amount
    HAVING min(gap) <= 7
    UNION ALL
    SELECT old, 'supplier_concentration_spend', department, supplier, 0, n, 'high'
    FROM shares
    WHERE sign(all_spend) * spend * 100 > abs(all_spend) * 15
    UNION ALL
    SELECT old, 'supplier_concentration_txn', department, supplier, 0, n, 'medium'
    FROM shares
    WHERE n * 10 > all_n
)
SELECT anomaly_type, department, supplier, amount::DOUBLE AS payment_amount,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(old) THEN 'resolved'
         ELSE 'new' END AS change,
    max(if(old, n, 0)) AS count_before, max(if(old, 0, n)) AS count_after,
    max(severity) FILTER (old) AS severity_before, max(severity) FILTER (NOT old) AS severity_after
FROM findings
GROUP BY anomaly_type, department, supplier, amount
HAVING count_before <> count_after
