WITH moves AS (
    SELECT department, coalesce(supplier, '') AS supplier,
        sum(if(age BETWEEN 12 AND 23, amount, 0)) AS earlier,
        sum(if(age < 12, amount, 0)) AS later, later - earlier AS moved
    FROM (SELECT *, date_diff('month', date, max(date) OVER ()) AS age FROM payments)
    GROUP BY 1, 2
)
SELECT department, if(moved > 0, 'rise', 'fall') AS direction,
    (row_number() OVER (PARTITION BY department, moved > 0 ORDER BY abs(moved) DESC, supplier))::INT
        AS rank,
    supplier, earlier::DOUBLE AS previous_spend, later::DOUBLE AS current_spend,
    moved::DOUBLE AS change,
    (sum(moved) OVER (PARTITION BY department))::DOUBLE AS department_change
FROM moves
WHERE moved <> 0
QUALIFY rank <= 5
