-- uses: classified
WITH scopes AS (
    SELECT scope, name, count(*) AS n, list(amount::DOUBLE ORDER BY amount) AS sorted
    FROM (
        SELECT amount, unnest(['overall', 'department', 'category']) AS scope,
            unnest(['', department, category]) AS name
        FROM classified
    )
    GROUP BY scope, name
)
SELECT scope, name, n AS transactions, sorted[1] AS min,
    sorted[floor((n - 1) * 0.25 + 1.5)::BIGINT] AS quartile_25, list_median(sorted) AS median,
    sorted[floor((n - 1) * 0.75 + 1.5)::BIGINT] AS quartile_75,
    sorted[floor((n - 1) * 0.95 + 1.5)::BIGINT] AS percentile_95, sorted[-1] AS max
FROM scopes
