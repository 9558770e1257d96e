WITH names AS (
    SELECT supplier,
        array_to_string([run FOR run IN regexp_extract_all(upper(supplier), '[\pL\p{Nd}]+')
                         IF run NOT IN ('LTD', 'LIMITED', 'PLC', 'LLP', 'AND')], '') AS core,
        list_distinct(list(nullif(replace(upper(postcode), ' ', ''), ''))) AS postcodes
    FROM payments
    GROUP BY supplier
), alphabet AS (
    -- levenshtein counts bytes, so wider letters are swapped for ASCII that no core contains.
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide
    FROM (SELECT unnest(regexp_extract_all(core, '[^A-Z0-9]')) AS letter FROM names)
), narrowed AS (
    SELECT supplier, postcodes,
        translate(core, (SELECT wide FROM alphabet), 'abcdefghijklmnopqrstuvwxyz!#$%&()*+,') AS core
    FROM names
    WHERE names.core <> ''
), linked AS (
    SELECT *, unnest(list_append(postcodes, 'core ' || core)) AS link FROM narrowed
)
SELECT DISTINCT a.supplier AS supplier_a, b.supplier AS supplier_b,
    levenshtein(a.core, b.core)::INT AS edits,
    list_has_any(a.postcodes, b.postcodes) AS shares_postcode
FROM linked a JOIN linked b ON a.link = b.link AND a.supplier < b.supplier
WHERE levenshtein(a.core, b.core) <= 2
