-- uses: loaded_payments
SELECT * EXCLUDE (path) REPLACE (amount::DOUBLE AS amount) FROM loaded_payments
