SELECT payment_id, 'high_payment' AS anomaly_type, 'high' AS severity, department, supplier,
    format('Payment of £{:,.0f} exceeds £{:,.0f} threshold', amount::DOUBLE, threshold::DOUBLE)
        AS details,
    amount, 1::BIGINT AS count
FROM payments JOIN payment_thresholds USING (department)
WHERE amount > threshold
