-- uses: classified, high
SELECT payment_id, c.department, c.supplier, date, c.amount::DOUBLE AS amount, category,
    (c.amount - threshold)::DOUBLE AS excess, details
FROM classified c JOIN payment_thresholds USING (department) JOIN high USING (payment_id)
