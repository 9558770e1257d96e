-- uses: classified
WITH counts AS (
    SELECT tier, count(payment_id) AS n
    FROM (VALUES (0), (1), (2), (3)) tiers(tier) LEFT JOIN classified USING (tier)
    GROUP BY tier
)
SELECT tier, n AS transactions, coalesce(n / nullif(sum(n) OVER (), 0) * 100, 0) AS pct,
    (sum(n) OVER (ORDER BY tier))::BIGINT AS cumulative_transactions,
    coalesce(cumulative_transactions / nullif(sum(n) OVER (), 0) * 100, 0) AS cumulative_pct
FROM counts
