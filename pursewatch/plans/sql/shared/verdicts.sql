SELECT payment_id, first(category ORDER BY reviewed_at DESC, review_id DESC) AS label
FROM category_reviews
WHERE category IS NOT NULL
GROUP BY payment_id
