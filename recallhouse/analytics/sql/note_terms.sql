-- The notes that have a word, with the word as it is compared.
-- uses: transform_notes
SELECT collection_id, id AS note_id, language,
       trim(regexp_replace(word, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ') AS term
FROM transform_notes WHERE word != 'NULL'
