SELECT unnest(generate_series(
    date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS first_day
FROM payments
