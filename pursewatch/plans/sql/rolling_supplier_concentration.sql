WITH monthly AS (
    SELECT department, supplier, date_trunc('month', date) AS first_day,
        sum(amount) AS net, count(*) AS n
    FROM payments
    GROUP BY ALL
), periods AS (
    SELECT e.department, e.first_day, supplier, sum(net) AS own, sum(n) AS own_n,
        sum(sum(net)) OVER (PARTITION BY e.department, e.first_day) AS whole,
        sum(sum(n)) OVER (PARTITION BY e.department, e.first_day) AS whole_n
    FROM (SELECT DISTINCT department, first_day FROM monthly) e
    JOIN monthly m ON m.department = e.department
        AND date_diff('month', m.first_day, e.first_day) BETWEEN 0 AND 11
    GROUP BY e.department, e.first_day, supplier
)
SELECT department, strftime(first_day, '%Y-%m') AS month, supplier, own::DOUBLE AS spend,
    own_n::BIGINT AS transactions, own / nullif(whole, 0) * 100 AS spend_pct,
    own_n / whole_n * 100 AS transactions_pct
FROM periods
WHERE sign(whole) * own * 100 > abs(whole) * 15 OR own_n * 10 > whole_n
