-- uses: duplicates
SELECT * REPLACE (amount::DOUBLE AS amount) FROM duplicates
