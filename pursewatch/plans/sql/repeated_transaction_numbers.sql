SELECT transaction_number, count(*) AS occurrences, count(DISTINCT department) AS departments,
    count(DISTINCT [supplier]) AS suppliers, count(DISTINCT date) AS dates,
    sum(amount)::DOUBLE AS spend
FROM payments
GROUP BY transaction_number
HAVING count(*) > 1
