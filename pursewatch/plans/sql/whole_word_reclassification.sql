-- uses: classified, keyword_hits
WITH best AS (
    SELECT text, first(category ORDER BY priority, category) AS category
    FROM keyword_hits
    WHERE len([place FOR place IN range(1, length(text) + 1)
               IF substr(lower(text), place, length(keyword)) = lower(keyword)
               AND NOT regexp_matches(
                   substr(' ' || text, place, 1) || substr(text, place + length(keyword), 1),
                   '[\pL\p{Nd}]')]) > 0
    GROUP BY text
)
SELECT payment_id, c.category AS substring_category,
    coalesce(d.category, t.category, 'Uncategorised') AS word_category,
    CASE WHEN d.category IS NOT NULL THEN 1 WHEN t.category IS NOT NULL THEN 2
         ELSE 3 END AS word_tier,
    amount::DOUBLE AS amount
FROM classified c
LEFT JOIN best d ON d.text = description
LEFT JOIN best t ON t.text = expense_type
WHERE tier > 0 AND substring_category <> word_category
