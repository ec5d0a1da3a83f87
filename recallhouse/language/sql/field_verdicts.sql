-- The verdicts on every field of every note text.
-- uses: note_texts, cleaned_texts, text_verdicts
SELECT flds, field_count, position, detector, language, score,
       if(word_count <= 3, cleaned, NULL) AS word
FROM note_texts JOIN cleaned_texts ON field = text JOIN text_verdicts USING (cleaned)
