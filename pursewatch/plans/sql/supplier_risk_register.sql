-- uses: anomalies
WITH flagged AS (
    SELECT supplier, count(*) FILTER (anomaly_type = 'high_payment') AS high_payments,
        count(*) FILTER (anomaly_type = 'duplicate_pattern') AS duplicate_patterns,
        count(*) FILTER (anomaly_type LIKE 'supplier%') AS concentration_flags,
        count(*) FILTER (severity = 'high') AS high_severity,
        count(DISTINCT department) AS flagged_departments
    FROM anomalies
    WHERE supplier <> ''
    GROUP BY supplier
), paid AS (
    SELECT supplier, count(*) AS transactions, sum(amount) AS net, max(date) AS last_paid
    FROM payments
    GROUP BY supplier
)
SELECT supplier, row_number() OVER (ORDER BY high_severity DESC, net DESC, supplier) AS rank,
    flagged.* EXCLUDE (supplier), transactions, net::DOUBLE AS spend, last_paid
FROM flagged JOIN paid USING (supplier)
