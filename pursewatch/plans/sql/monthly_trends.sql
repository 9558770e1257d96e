-- uses: shares
SELECT name AS period, (row_number() OVER (ORDER BY name))::INT AS rank,
    * EXCLUDE (dimension, name, rank, unique_suppliers)
FROM shares
WHERE dimension = 'month'
