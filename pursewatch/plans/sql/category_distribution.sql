-- uses: classified
SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS rank,
    count(*) AS transactions, count(*) / sum(count(*)) OVER () * 100 AS pct_of_total_transactions
FROM classified
GROUP BY category
