-- uses: loaded_classified
WITH shares AS (
    SELECT sum(amount) AS spend, count(*) AS n,
        sum(sum(amount)) OVER (PARTITION BY department) AS all_spend,
        sum(count(*)) OVER (PARTITION BY department) AS all_n
    FROM loaded_classified
    GROUP BY department, supplier
), gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY department, supplier, amount ORDER BY date) AS gap
    FROM loaded_classified
), findings AS (
    SELECT true AS is_high
    FROM loaded_classified JOIN payment_thresholds USING (department)
    WHERE amount > threshold
    UNION ALL
    SELECT count(*) >= 4 FROM gaps GROUP BY department, supplier, amount HAVING min(gap) <= 7
    UNION ALL
    SELECT true FROM shares WHERE sign(all_spend) * spend * 100 > abs(all_spend) * 15
    UNION ALL
    SELECT false FROM shares WHERE n * 10 > all_n
)
SELECT count(*) AS transactions, sum(amount)::DOUBLE AS total_spend,
    count(*) FILTER (category = 'Uncategorised') AS uncategorised,
    (SELECT count(*) FROM findings) AS anomalies,
    (SELECT count(*) FROM findings WHERE is_high) AS high_severity,
    0::BIGINT AS issues,
    list_sum([bool_or(department = ''), bool_or(expense_type = ''), bool_or(supplier = ''),
              bool_or(amount < 0), bool_or(amount = 0),
              count(DISTINCT transaction_number) < count(*)]::INT[])::BIGINT AS warnings
FROM loaded_classified
HAVING count(*) > 0
    AND NOT EXISTS (FROM expense_type_rules ANTI JOIN category_keywords USING (category))
    AND NOT EXISTS (FROM department_layouts ANTI JOIN payment_thresholds USING (department))
