WITH large AS (
    SELECT * FROM payments JOIN payment_thresholds USING (department)
    WHERE supplier <> '' AND amount <= threshold AND amount > threshold - amount
)
SELECT d.department, d.supplier, d.date, min(p.date) AS first_date, count(*) AS transactions,
    sum(amount)::DOUBLE AS total_amount, max(threshold)::DOUBLE AS threshold
FROM (SELECT DISTINCT department, supplier, date FROM large) d
JOIN large p ON p.department = d.department AND p.supplier = d.supplier
    AND d.date - p.date BETWEEN 0 AND 7
GROUP BY d.department, d.supplier, d.date
HAVING count(*) >= 2
