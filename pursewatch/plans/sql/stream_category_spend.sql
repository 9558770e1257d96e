-- uses: classified
SELECT department, strftime(date, '%Y-%m') AS month, category, count(*) AS transactions,
    sum(amount)::DOUBLE AS spend, max(amount)::DOUBLE AS largest_payment
FROM classified
GROUP BY 1, 2, 3
