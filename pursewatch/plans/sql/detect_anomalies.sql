-- uses: anomalies
SELECT * REPLACE (amount::DOUBLE AS amount) FROM anomalies
