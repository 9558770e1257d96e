-- uses: high
SELECT * REPLACE (amount::DOUBLE AS amount) FROM high
