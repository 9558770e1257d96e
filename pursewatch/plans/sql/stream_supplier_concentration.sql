-- uses: concentration
SELECT * REPLACE (amount::DOUBLE AS amount) FROM concentration
