-- uses: classified, keyword_hits
WITH found AS (
    SELECT payment_id, keyword, c.category, amount, bool_or(tier = decides_at) AS deciding
    FROM (
        SELECT *, unnest([description, expense_type]) AS text, unnest([1, 2]) AS decides_at
        FROM classified
    ) c JOIN keyword_hits USING (text)
    GROUP BY ALL
)
SELECT keyword, k.category, count(payment_id) AS matches,
    count(*) FILTER (deciding AND f.category = k.category) AS wins,
    count(*) FILTER (deciding AND f.category <> k.category) AS losses,
    coalesce(sum(amount) FILTER (deciding AND f.category = k.category), 0)::DOUBLE AS won_spend
FROM (SELECT DISTINCT keyword, category FROM category_keywords) k LEFT JOIN found f USING (keyword)
GROUP BY keyword, k.category
