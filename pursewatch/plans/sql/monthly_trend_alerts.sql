-- uses: classified, calendar_months
WITH expected AS (
    SELECT *, unnest((SELECT list(first_day) FROM calendar_months)) AS first_day
    FROM (SELECT DISTINCT department, category FROM classified)
), series AS (
    SELECT department, category, first_day, coalesce(sum(amount), 0) AS net
    FROM expected
    LEFT JOIN (SELECT *, date_trunc('month', date) AS first_day FROM classified)
        USING (department, category, first_day)
    GROUP BY ALL
), compared AS (
    SELECT *, sum(net) OVER recent AS six_months
    FROM series
    WINDOW recent AS (PARTITION BY department, category ORDER BY first_day
                      ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 6
)
SELECT department, category, strftime(first_day, '%Y-%m') AS month,
    CASE WHEN net * 3 > six_months THEN 'surge'
         WHEN net * 12 < six_months THEN 'drop' END AS direction,
    net::DOUBLE AS spend, six_months / 6 AS baseline,
    (spend - baseline) / baseline * 100 AS change_pct
FROM compared
WHERE six_months > 0 AND direction IS NOT NULL
