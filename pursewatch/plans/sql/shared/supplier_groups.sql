-- uses: name_pairs
WITH RECURSIVE names AS (
    SELECT supplier, count(*) AS n, sum(amount) AS spend
    FROM payments
    WHERE supplier <> ''
    GROUP BY supplier
), links AS (
    SELECT supplier_a AS a, supplier_b AS b FROM name_pairs
    UNION ALL SELECT supplier_b, supplier_a FROM name_pairs
), reach(supplier, member) AS (
    SELECT supplier, supplier FROM names
    UNION
    SELECT supplier, b FROM reach JOIN links ON a = member
)
SELECT r.supplier, first(member ORDER BY n DESC, member) AS group_name, count(*) AS spellings,
    sum(n)::BIGINT AS group_transactions, sum(spend)::DOUBLE AS group_spend
FROM reach r JOIN names ON names.supplier = r.member
GROUP BY r.supplier
