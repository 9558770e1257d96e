-- uses: opened_files
WITH files AS (
    SELECT path, department, delivered_at, lacking,
        list_distinct([name FOR name IN names
                       IF name <> '' AND NOT list_contains(required, name)]) AS unexpected
    FROM opened_files JOIN spend_files USING (path)
    WHERE known AND NOT reread
), compared AS (
    -- Edits are counted in bytes here, so the wide characters of these headers are narrowed first.
    SELECT *, translate(lower(trim(expected)), '£' || chr(65533), '$?') AS one,
        translate(lower(trim(found)), '£' || chr(65533), '$?') AS other,
        levenshtein(one, other) / greatest(length(one), length(other), 1) AS retyped
    FROM files, unnest(lacking) l(expected), unnest(unexpected) u(found)
    QUALIFY row_number() OVER (PARTITION BY path, expected ORDER BY retyped, found) = 1
)
SELECT department, expected, found, count(*) AS files, min(delivered_at)::DATE AS first_seen,
    max(delivered_at)::DATE AS last_seen, min(path) AS example_path
FROM compared
WHERE retyped <= 0.5 OR len(lacking) = 1 AND len(unexpected) = 1
GROUP BY ALL
