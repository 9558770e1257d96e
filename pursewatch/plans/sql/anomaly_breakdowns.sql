-- uses: anomalies
WITH counts AS (
    SELECT breakdown, value, count(*) AS count
    FROM (
        SELECT unnest(['type', 'severity', 'department', 'type_severity']) AS breakdown,
            unnest([anomaly_type, severity, department, anomaly_type || '/' || severity]) AS value
        FROM anomalies
    )
    GROUP BY breakdown, value
    UNION ALL
    SELECT 'total', '', count(*) FROM anomalies
)
SELECT *, (row_number() OVER (PARTITION BY breakdown ORDER BY count DESC, value))::INT AS rank
FROM counts
