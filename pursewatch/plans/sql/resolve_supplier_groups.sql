-- uses: supplier_groups
SELECT * FROM supplier_groups
