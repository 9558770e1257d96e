SELECT min(date) AS start_date, max(date) AS end_date,
    (date_diff('month', min(date), max(date)) + 1)::INT AS months_covered,
    count(*) AS total_transactions, sum(amount)::DOUBLE AS total_spend_gbp,
    total_spend_gbp / count(*) AS average_transaction_value,
    median(amount::DOUBLE) AS median_transaction_value,
    count(DISTINCT [supplier]) AS unique_suppliers,
    count(DISTINCT department) AS unique_departments,
    total_spend_gbp / months_covered AS average_monthly_spend_gbp,
    count(*) FILTER (amount < 0) AS negative_transactions,
    count(*) FILTER (amount = 0) AS zero_value_transactions,
    coalesce(max(supplier_spend) / nullif(total_spend_gbp, 0) * 100, 0)
        AS largest_supplier_share_pct
FROM (SELECT *, sum(amount) OVER (PARTITION BY supplier) AS supplier_spend FROM payments)
HAVING count(*) > 0
