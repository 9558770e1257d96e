-- uses: verdicts
WITH types AS (
    SELECT department, expense_type, mode(label) AS verdict, count(label) AS labelled,
        list(label) AS votes, count(*) AS transactions, sum(amount)::DOUBLE AS spend
    FROM payments LEFT JOIN verdicts USING (payment_id)
    WHERE expense_type <> ''
    GROUP BY department, expense_type
)
SELECT department, expense_type, verdict AS category, r.category AS current_category, labelled,
    len([vote FOR vote IN votes IF vote = verdict]) AS agreeing, transactions, spend
FROM types LEFT JOIN expense_type_rules r USING (department, expense_type)
WHERE labelled >= 3 AND agreeing * 3 > labelled * 2 AND verdict IS DISTINCT FROM r.category
