-- uses: note_texts, cleaned_texts
SELECT collection_id, id AS note_id, position, cleaned, word_count
FROM notes JOIN note_texts USING (flds) JOIN cleaned_texts ON field = text
