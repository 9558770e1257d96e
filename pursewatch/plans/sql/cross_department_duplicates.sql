-- uses: purchases
SELECT p.payment_id, p.department, p.supplier, p.amount::DOUBLE AS amount,
    count(*) OVER (PARTITION BY p.payment_id) AS partners, o.payment_id AS match_id,
    o.department AS match_department, abs(p.date - o.date)::INT AS days_apart
FROM purchases p
JOIN purchases o ON o.supplier = p.supplier AND o.amount = p.amount
    AND o.department <> p.department AND abs(p.date - o.date) <= 7
QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY days_apart, o.payment_id) = 1
