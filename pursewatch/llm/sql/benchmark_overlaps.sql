WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[place:place + 9], ' ')
            FOR place IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(opening, opening + size)) AS word
    FROM (
        SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS opening,
            unnest([array_to_string(words[place:place + size - 1], ' ')
                FOR place IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)
    )
    JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
