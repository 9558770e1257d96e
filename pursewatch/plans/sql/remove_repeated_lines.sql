SELECT first(payment_id ORDER BY loaded_at, payment_id) AS payment_id, count(*) AS copies,
    (sum(amount) - amount)::DOUBLE AS removed_amount
FROM payments
GROUP BY department, coalesce(entity, ''), coalesce(expense_area, ''),
    coalesce(transaction_number, ''), date, amount, coalesce(expense_type, ''),
    coalesce(supplier, ''), coalesce(description, ''), coalesce(postcode, '')
