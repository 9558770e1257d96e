-- uses: classified, verdicts
SELECT payment_id, coalesce(label, c.category) AS category,
    CASE WHEN label IS NOT NULL THEN 'review' WHEN tier < 3 THEN 'rule'
         ELSE 'none' END AS decided_by,
    coalesce(label <> c.category, false) AS overturned
FROM classified c LEFT JOIN verdicts USING (payment_id)
