WITH checks AS (
    UNPIVOT (
        SELECT count(*) AS total,
            count(*) FILTER (department IS NULL) AS null_department,
            count(*) FILTER (date IS NULL) AS null_date,
            count(*) FILTER (amount IS NULL) AS null_amount,
            count(*) FILTER (supplier IS NULL) AS null_supplier,
            count(*) FILTER (department = '') AS empty_department,
            count(*) FILTER (expense_type = '') AS empty_expense_type,
            count(*) FILTER (supplier = '') AS empty_supplier,
            count(*) FILTER (amount < 0) AS negative_amount,
            count(*) FILTER (amount = 0) AS zero_amount,
            count(*) FILTER (uses > 1) AS repeated_number,
            count(DISTINCT [transaction_number]) FILTER (uses > 1) AS numbers
        FROM (SELECT *, count(*) OVER (PARTITION BY transaction_number) AS uses FROM payments)
    ) ON COLUMNS(* EXCLUDE (total, numbers)) INTO NAME check_name VALUE affected
), shown AS (
    SELECT *, regexp_replace(check_name, '^[a-z]+_', '') AS field, format('{:,}', affected) AS n,
        format('{:.2f}', affected / total * 100) AS p
    FROM checks
    WHERE affected > 0
)
SELECT check_name, if(check_name LIKE 'null%', 'issue', 'warning') AS level, affected,
    affected / total * 100 AS pct,
    CASE split_part(check_name, '_', 1)
        WHEN 'null' THEN format('{}: {} null values ({}%)', field, n, p)
        WHEN 'empty' THEN format('{}: {} empty strings ({}%)', field, n, p)
        WHEN 'negative' THEN format('Negative amounts: {} ({}%) - likely refunds', n, p)
        WHEN 'zero' THEN format('Zero amounts: {} ({}%)', n, p)
        ELSE format('Duplicate transaction numbers: {:,} IDs with {} total occurrences', numbers, n)
    END AS message
FROM shown
