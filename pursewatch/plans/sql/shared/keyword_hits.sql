SELECT text, keyword, category, priority
FROM (SELECT DISTINCT unnest([description, expense_type]) AS text FROM payments)
JOIN category_keywords ON keyword <> '' AND contains(lower(text), lower(keyword))
