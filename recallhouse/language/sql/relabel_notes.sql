-- uses: text_matches, field_verdicts
WITH wider AS (
    SELECT flds, language, word FROM field_verdicts
    WHERE position < 3 AND language IN ('pt', 'pl', 'it', 'es', 'de')
    QUALIFY row_number() OVER (PARTITION BY flds ORDER BY detector = 'fallback', position) = 1
)
SELECT collection_id, id AS note_id, usual.language AS old_language, usual.word AS old_word,
       wider.language AS new_language, wider.word AS new_word
FROM notes LEFT JOIN text_matches usual USING (flds) LEFT JOIN wider USING (flds)
WHERE usual.language IS DISTINCT FROM wider.language OR usual.word IS DISTINCT FROM wider.word
