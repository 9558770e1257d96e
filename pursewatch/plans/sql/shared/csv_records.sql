-- uses: file_texts
-- Record 0 is the header.
WITH split AS (
    SELECT path, reread,
        [record FOR record IN [
            regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^"\n])+\n?')
        ] IF record <> ''] AS records
    FROM file_texts
), numbered AS (
    SELECT path, reread, unnest(records) AS record, unnest(range(len(records))) AS record_no
    FROM split
)
SELECT path, reread, record_no,
    [CASE WHEN cell[2] = '"' THEN replace(cell[3:-2], '""', '"') ELSE cell[2:] END
     FOR cell IN regexp_extract_all(',' || record, ',(?:"[^"]*"|[^",])*')] AS cells
FROM numbered
