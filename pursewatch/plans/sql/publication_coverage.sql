-- uses: calendar_months
WITH expected AS (
    SELECT department, unnest((SELECT list(first_day) FROM calendar_months)) AS first_day
    FROM (SELECT DISTINCT department FROM payments)
), delayed AS (
    SELECT *, date_trunc('month', date) AS first_day, loaded_at::DATE - last_day(date) AS delay
    FROM payments
)
SELECT department, strftime(first_day, '%Y-%m') AS month, count(payment_id) AS transactions,
    count(DISTINCT source_file) AS files, count(payment_id) = 0 AS missing,
    min(delay)::INT AS first_delay_days, max(delay)::INT AS last_delay_days,
    count(*) FILTER (delay > 60) AS late_rows
FROM expected LEFT JOIN delayed USING (department, first_day)
GROUP BY department, first_day
