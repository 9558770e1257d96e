-- uses: classified
SELECT payment_id, coalesce(by_description, by_type, 'Uncategorised') AS category,
    CASE WHEN by_description IS NOT NULL THEN 1 WHEN by_type IS NOT NULL THEN 2 ELSE 3 END AS tier,
    by_lookup AS lookup_category,
    coalesce(by_lookup <> coalesce(by_description, by_type), false) AS conflict
FROM classified
