-- uses: classified
WITH sellers AS (
    SELECT department, category, supplier, sum(amount) AS gross,
        sum(amount) / sum(sum(amount)) OVER (PARTITION BY department, category) * 100 AS share
    FROM classified
    WHERE amount > 0 AND supplier <> ''
    GROUP BY department, category, supplier
)
SELECT department, category, count(*) AS suppliers, sum(gross)::DOUBLE AS gross_spend,
    first(supplier ORDER BY gross DESC, supplier) AS top_supplier, max(share) AS top_share_pct,
    list_sum(max(share, 5)) AS top_five_pct, sum(share * share) AS concentration_index
FROM sellers
GROUP BY department, category
