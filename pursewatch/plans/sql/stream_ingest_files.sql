-- uses: loaded_classified
SELECT * REPLACE (amount::DOUBLE AS amount) FROM loaded_classified
