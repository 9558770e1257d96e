-- uses: shares
SELECT name AS category, * EXCLUDE (dimension, name, unique_suppliers)
FROM shares
WHERE dimension = 'category'
