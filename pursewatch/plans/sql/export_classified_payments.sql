-- uses: classified
SELECT department, coalesce(entity, '') AS entity, coalesce(expense_area, '') AS expense_area,
    coalesce(transaction_number, '') AS transaction_number, date, amount::DOUBLE AS amount,
    coalesce(expense_type, '') AS expense_type, coalesce(supplier, '') AS supplier,
    coalesce(description, '') AS description, coalesce(postcode, '') AS postcode,
    source_file, month, category
FROM classified
