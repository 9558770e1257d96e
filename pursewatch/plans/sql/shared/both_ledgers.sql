-- uses: winning_files, loaded_payments
-- The ledger before the deliveries (old) and after them, with null text read as ''.
SELECT old, department, source_file, date, amount, expense_type, description,
    coalesce(supplier, '') AS supplier, coalesce(transaction_number, '') AS transaction_number
FROM (
    SELECT true AS old, * FROM payments
    UNION ALL BY NAME
    SELECT false AS old, * FROM payments ANTI JOIN winning_files USING (department, source_file)
    UNION ALL BY NAME
    SELECT false AS old, * FROM loaded_payments SEMI JOIN winning_files USING (path)
)
