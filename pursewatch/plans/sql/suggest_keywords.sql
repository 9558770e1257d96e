-- uses: classified, verdicts
WITH worded AS (
    SELECT tier, amount, label,
        unnest(list_distinct(regexp_extract_all(
            replace(lower(concat_ws(' ', description, expense_type)), 'ς', 'σ'), '\pL{4,}'
        ))) AS keyword
    FROM classified LEFT JOIN verdicts USING (payment_id)
), votes AS (
    SELECT keyword, label AS category, sum(count(*)) OVER (PARTITION BY keyword) AS labelled,
        count(*) AS agreeing
    FROM worded
    WHERE label IS NOT NULL
    GROUP BY keyword, label
)
SELECT keyword, category, labelled::BIGINT AS labelled, agreeing, count(*) AS transactions,
    sum(amount)::DOUBLE AS spend
FROM votes JOIN worded USING (keyword)
WHERE tier = 3 AND labelled >= 5 AND 5 * agreeing >= 4 * labelled
GROUP BY ALL
