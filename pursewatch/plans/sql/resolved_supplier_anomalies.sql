-- uses: supplier_groups, anomalies
WITH by_firm AS (
    SELECT department, supplier AS spelling, coalesce(group_name, supplier) AS firm, amount,
        date - lag(date) OVER (PARTITION BY department, firm, amount ORDER BY date) AS gap
    FROM payments LEFT JOIN supplier_groups USING (supplier)
), shares AS (
    SELECT department, firm, sum(amount) AS spend, count(*) AS n,
        list(DISTINCT [spelling]) AS names,
        sum(sum(amount)) OVER (PARTITION BY department) AS all_spend,
        sum(count(*)) OVER (PARTITION BY department) AS all_n
    FROM by_firm
    GROUP BY department, firm
), findings AS (
    SELECT 'duplicate_pattern' AS anomaly_type, if(count(*) >= 4, 'high', 'medium') AS severity,
        department, firm AS supplier,
        format('£{:,.0f} paid {} times within 7 days', amount::DOUBLE, count(*)) AS details,
        amount, count(*) AS count, list(DISTINCT [spelling]) AS names
    FROM by_firm
    GROUP BY department, firm, amount
    HAVING min(gap) <= 7
    UNION ALL
    SELECT 'supplier_concentration_spend', 'high', department, firm,
        format('{:.1f}% of department total spend (>15.0% threshold)',
               spend::DOUBLE / all_spend::DOUBLE * 100), spend, n, names
    FROM shares
    WHERE sign(all_spend) * spend * 100 > abs(all_spend) * 15
    UNION ALL
    SELECT 'supplier_concentration_txn', 'medium', department, firm,
        format('{:.1f}% of department transactions (>10.0% threshold)', n / all_n * 100),
        spend, n, names
    FROM shares
    WHERE n * 10 > all_n
)
SELECT * EXCLUDE (names) REPLACE (amount::DOUBLE AS amount), len(names) AS spellings,
    NOT EXISTS (FROM anomalies a
                WHERE a.anomaly_type = f.anomaly_type AND a.department = f.department
                    AND (a.amount = f.amount OR a.anomaly_type <> 'duplicate_pattern')
                    AND list_contains(f.names, [a.supplier])) AS revealed
FROM findings f
