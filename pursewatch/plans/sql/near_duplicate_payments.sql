-- uses: purchases
SELECT p.payment_id, o.payment_id AS match_id, p.amount::DOUBLE AS amount,
    (p.amount - o.amount)::DOUBLE AS difference, (p.date - o.date)::INT AS days_apart
FROM purchases p
JOIN purchases o ON o.department = p.department AND o.supplier = p.supplier
    AND coalesce(o.expense_type, '') = coalesce(p.expense_type, '')
    AND p.date - o.date BETWEEN 0 AND 7
    AND o.amount <> p.amount AND abs(p.amount - o.amount)::DECIMAL(28, 2) * 100 <= p.amount
QUALIFY row_number() OVER (
    PARTITION BY p.payment_id ORDER BY abs(p.amount - o.amount), o.date DESC, o.payment_id) = 1
