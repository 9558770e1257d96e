-- uses: high, duplicates, concentration
SELECT * EXCLUDE (payment_id) FROM high
UNION ALL SELECT * FROM duplicates
UNION ALL SELECT * FROM concentration
