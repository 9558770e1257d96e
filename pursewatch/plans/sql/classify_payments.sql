-- uses: classified
SELECT payment_id, category, tier FROM classified
