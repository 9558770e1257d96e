-- uses: keyword_hits
WITH best AS (
    SELECT text, first(category ORDER BY priority, category) AS category
    FROM keyword_hits
    GROUP BY text
)
SELECT p.*, r.category AS by_lookup, d.category AS by_description, t.category AS by_type,
    coalesce(r.category, d.category, t.category, 'Uncategorised') AS category,
    CASE WHEN r.category IS NOT NULL THEN 0 WHEN d.category IS NOT NULL THEN 1
         WHEN t.category IS NOT NULL THEN 2 ELSE 3 END AS tier
FROM payments p
LEFT JOIN expense_type_rules r ON r.department = p.department AND r.expense_type = p.expense_type
LEFT JOIN best d ON d.text = p.description
LEFT JOIN best t ON t.text = p.expense_type
