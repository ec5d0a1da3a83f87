-- uses: note_texts, cleaned_texts
SELECT collection_id, id AS note_id, position, cleaned, word_count, eligible,
       word_count > 3 AS is_sentence
FROM notes JOIN note_texts USING (flds) JOIN cleaned_texts ON field = text
WHERE position < least(3, field_count) - 1
