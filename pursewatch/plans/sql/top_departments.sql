-- uses: shares
SELECT rank, name AS department, * EXCLUDE (dimension, name, rank)
FROM shares
WHERE dimension = 'department' AND rank <= 5
