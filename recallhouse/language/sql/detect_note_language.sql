-- uses: text_matches
SELECT collection_id, id AS note_id, language, word, detector, position
FROM notes LEFT JOIN text_matches USING (flds)
