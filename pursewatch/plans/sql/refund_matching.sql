-- uses: purchases
WITH matched AS (
    SELECT r.payment_id AS refund_id, r.amount::DOUBLE AS amount, o.payment_id AS original_id,
        (r.date - o.date)::INT AS days_to_refund
    FROM (FROM payments WHERE amount < 0) r
    LEFT JOIN purchases o ON o.department = r.department AND o.supplier = r.supplier
        AND o.amount = -r.amount AND o.date <= r.date
    QUALIFY row_number() OVER (
        PARTITION BY r.payment_id ORDER BY o.date DESC, o.payment_id DESC) = 1
)
SELECT *, nullif(count(original_id) OVER (PARTITION BY original_id), 0) AS refunds_on_original
FROM matched
