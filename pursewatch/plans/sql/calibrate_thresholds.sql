WITH fresh AS (
    SELECT department,
        list(amount ORDER BY amount)[floor((count(*) - 1) * 0.95 + 1.5)::BIGINT] AS percentile
    FROM payments
    GROUP BY department
)
SELECT department, count(*) AS sample_rows, threshold::DOUBLE AS old_threshold,
    percentile::DOUBLE AS new_threshold, count(*) FILTER (amount > threshold) AS flagged_old,
    count(*) FILTER (amount > percentile) AS flagged_new,
    threshold IS NULL OR max(date) > calculated_on + INTERVAL 3 MONTH AS stale
FROM payments JOIN fresh USING (department) LEFT JOIN payment_thresholds USING (department)
GROUP BY department, threshold, percentile, calculated_on
