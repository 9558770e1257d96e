-- uses: classified
WITH usual AS (
    SELECT supplier, category, count(*) AS support,
        count(*) / sum(count(*)) OVER (PARTITION BY supplier) AS share
    FROM classified
    WHERE tier < 3 AND supplier <> ''
    GROUP BY supplier, category
    QUALIFY row_number() OVER (PARTITION BY supplier ORDER BY count(*) DESC, category) = 1
)
SELECT payment_id, coalesce(u.category, 'Uncategorised') AS category,
    coalesce(support, 0) AS support, share
FROM classified LEFT JOIN usual u USING (supplier)
WHERE tier = 3
