-- uses: classified, calendar_months
WITH years AS (
    SELECT department, category, year(date - INTERVAL 3 MONTH)::INT AS financial_year,
        sum(if(month(date) = 3, amount, 0)) AS march, sum(if(month(date) = 3, 0, amount)) AS rest
    FROM classified
    GROUP BY ALL
)
SELECT department, category, financial_year, (march + rest)::DOUBLE AS year_spend,
    march::DOUBLE AS march_spend, if(rest > 0, march / (rest / 11), NULL) AS march_ratio,
    rest > 0 AND march * 22 > rest * 3 AS surge
FROM years
WHERE financial_year IN (
    SELECT year(first_day - INTERVAL 3 MONTH) FROM calendar_months GROUP BY 1 HAVING count(*) = 12)
