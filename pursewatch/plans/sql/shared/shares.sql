-- uses: classified
-- Totals and shares by each of four dimensions, ranked by spend.
WITH grouped AS (
    SELECT dimension, name, count(DISTINCT [supplier]) AS unique_suppliers,
        count(*) AS transactions, sum(amount) AS net
    FROM (
        SELECT *, unnest(['department', 'category', 'supplier', 'month']) AS dimension,
            unnest([department, category, supplier, strftime(date, '%Y-%m')]) AS name
        FROM classified
    )
    GROUP BY ALL
)
SELECT dimension, name, unique_suppliers,
    (row_number() OVER (PARTITION BY dimension ORDER BY net DESC, name NULLS FIRST))::INT AS rank,
    transactions, net::DOUBLE AS spend,
    coalesce(net / nullif(sum(net) OVER whole, 0) * 100, 0) AS pct_of_total_spend,
    transactions / sum(transactions) OVER whole * 100 AS pct_of_total_transactions
FROM grouped
WINDOW whole AS (PARTITION BY dimension)
