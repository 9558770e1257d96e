WITH dated AS (
    SELECT department, amount, date_trunc('month', date) AS first_day FROM payments
), limits AS (
    SELECT m.department, m.first_day, count(amount) AS history_rows,
        list(amount ORDER BY amount)[floor((count(*) - 1) * 0.95 + 1.5)::BIGINT] AS percentile
    FROM (SELECT DISTINCT department, first_day FROM dated) m
    LEFT JOIN dated h ON h.department = m.department
        AND date_diff('month', h.first_day, m.first_day) BETWEEN 1 AND 8
    GROUP BY m.department, m.first_day
)
SELECT department, strftime(first_day, '%Y-%m') AS month, history_rows,
    percentile::DOUBLE AS threshold, count(*) AS transactions,
    count(*) FILTER (amount > percentile) AS flagged,
    coalesce(sum(amount) FILTER (amount > percentile), 0)::DOUBLE AS flagged_spend
FROM dated JOIN limits USING (department, first_day)
GROUP BY department, first_day, history_rows, percentile
