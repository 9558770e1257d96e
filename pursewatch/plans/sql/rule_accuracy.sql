-- uses: classified, verdicts
WITH judged AS (
    SELECT label, category AS prediction FROM classified JOIN verdicts USING (payment_id)
)
SELECT category, count(*) FILTER (label = category) AS labelled,
    count(*) FILTER (prediction = category) AS predicted,
    count(*) FILTER (label = prediction) AS correct,
    correct / nullif(predicted, 0) AS precision, correct / nullif(labelled, 0) AS recall,
    2 * correct / (labelled + predicted) AS f1
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS category FROM judged)
GROUP BY category
