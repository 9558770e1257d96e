-- uses: purchases
SELECT supplier, row_number() OVER largest AS rank, gross::DOUBLE AS gross_spend,
    sum(gross) OVER largest / sum(gross) OVER () * 100 AS cumulative_pct,
    (sum(gross) OVER largest - gross) * 5 < sum(gross) OVER () * 4 AS core
FROM (SELECT supplier, sum(amount) AS gross FROM purchases GROUP BY supplier)
WINDOW largest AS (ORDER BY gross DESC, supplier)
