-- uses: name_pairs
SELECT * FROM name_pairs
