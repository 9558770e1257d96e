-- uses: high, duplicates, concentration
WITH cited AS (
    SELECT anomaly_type, severity, details, p.*, payment_id AS case_id
    FROM high JOIN payments p USING (payment_id)
    UNION ALL
    SELECT anomaly_type, severity, details, p.*,
        min(payment_id) OVER (PARTITION BY p.department, p.supplier, p.amount)
    FROM duplicates f
    JOIN payments p ON p.department = f.department AND p.amount = f.amount
        AND p.supplier IS NOT DISTINCT FROM f.supplier
    UNION ALL
    SELECT anomaly_type, severity, details, p.*,
        min(payment_id) OVER (PARTITION BY p.department, p.supplier)
    FROM concentration f
    JOIN payments p ON p.department = f.department AND p.supplier IS NOT DISTINCT FROM f.supplier
)
SELECT anomaly_type, case_id, row_number() OVER finding AS line_no, severity, details, payment_id,
    department, supplier, date, amount::DOUBLE AS amount, transaction_number, source_file,
    (date - lag(date) OVER finding)::INT AS days_since_previous
FROM cited
WINDOW finding AS (PARTITION BY anomaly_type, case_id ORDER BY date, payment_id)
