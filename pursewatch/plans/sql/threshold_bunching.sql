WITH counts AS (
    SELECT department, threshold,
        count(*) FILTER (ratio > pow(1.05, -4) AND ratio <= 1 / 1.05e0) + 0.5e0 AS lower,
        count(*) FILTER (ratio > 1 / 1.05e0 AND amount <= threshold) AS just_under,
        count(*) FILTER (amount > threshold AND ratio <= 1.05e0) AS just_over,
        count(*) FILTER (ratio > 1.05e0 AND ratio <= pow(1.05, 4)) + 0.5e0 AS upper
    FROM (
        SELECT *, amount::DOUBLE / threshold::DOUBLE AS ratio
        FROM payments JOIN payment_thresholds USING (department)
        WHERE threshold > 0
    )
    GROUP BY department, threshold
)
SELECT department, threshold::DOUBLE AS threshold, just_under, just_over,
    (just_under + just_over) / (1 + pow(upper / lower, 0.2)) AS expected_under,
    (ln((just_under + 0.5e0) / (just_over + 0.5e0)) - ln(lower / upper) / 5)
        / sqrt(1 / (just_under + 0.5e0) + 1 / (just_over + 0.5e0) + (1 / lower + 1 / upper) / 25)
        AS z_score,
    z_score > 3 AND just_under > 1.1 * expected_under AS bunched
FROM counts
WHERE just_under + just_over > 0
