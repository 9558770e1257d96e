-- uses: anomalies
SELECT (row_number() OVER (
        ORDER BY a.amount DESC, anomaly_type, department, supplier NULLS FIRST, details))::INT
        AS rank,
    anomaly_type, severity, department, supplier, details, a.amount::DOUBLE AS amount
FROM anomalies a
QUALIFY rank <= 5
