-- uses: note_texts
SELECT collection_id, id AS note_id, position,
       regexp_replace(field, '<[^>\n]*>', '', 'g') AS plain_text
FROM notes JOIN note_texts USING (flds)
