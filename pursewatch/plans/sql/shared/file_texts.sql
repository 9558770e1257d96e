-- uses: csv_files
-- Each file as lossy UTF-8 and, if it is not valid UTF-8, once more as Windows-1252.
WITH bytes AS (
    SELECT path, department, regexp_replace(hex(content), '^EFBBBF', '') AS digits,
        replace('(?:[0-7].|(?:C[2-9A-F]|D.)~|(?:E0[AB].|E[1-9ABCEF]~|ED[89].)~'
                || '|(?:F0[9AB].|F[123]~|F48.)~~)+', '~', '[89AB].') AS valid,
        replace('E0[AB].|E[1-9ABCEF]~|ED[89].|(?:F0[9AB].|F[123]~|F48.)(?:~)?|..',
                '~', '[89AB].') AS broken
    FROM csv_files
)
SELECT path, department, false AS reread,
    coalesce(array_to_string([
        CASE WHEN regexp_full_match(run, valid) THEN decode(unhex(run)) ELSE chr(65533) END
        FOR run IN regexp_extract_all(digits, valid || '|' || broken)], ''), '') AS text
FROM bytes
UNION ALL
SELECT path, department, true,
    array_to_string([
        CASE WHEN code BETWEEN 128 AND 159
             THEN replace('€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'[code - 127], '?', chr(65533))
             ELSE chr(code) END
        FOR code IN [('0x' || pair)::INT FOR pair IN regexp_extract_all(digits, '..')]], '')
FROM bytes
WHERE digits <> '' AND NOT regexp_full_match(digits, valid)
