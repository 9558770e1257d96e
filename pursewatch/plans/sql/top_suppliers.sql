-- uses: shares
SELECT rank, name AS supplier, * EXCLUDE (dimension, name, rank, unique_suppliers)
FROM shares
WHERE dimension = 'supplier' AND rank <= 5
